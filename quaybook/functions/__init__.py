"""Column expressions for parsing raw text. All of them run in the JVM."""
