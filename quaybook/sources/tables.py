"""Read the input tables, each stored as ``<name>.parquet`` in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.operators.crosstab import bind_crosstab, strip_year_prefix
from quaybook.operators.ledger import bind_ledger

# Explicit schemas for tables that are also read as streams, where schema inference is unavailable.
SCHEMAS = {
    "landing_lines": """
        document_id bigint, line_no int, version_no int, received_at timestamp_ntz,
        extract_year int, dokumenttype string, landingsdato string, rundvekt string,
        forstehandsverdi string, vessel_id bigint, receiver_id bigint, species_code string,
        gear string, grade string, replaces_id bigint, remark string
    """,
    "extract_archives": """
        archive_id bigint, file_path string, delivered_at timestamp_ntz, file_bytes binary
    """,
    "export_files": """
        file_id bigint, file_path string, delivered_at timestamp_ntz, file_bytes binary
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landing_lines`` and bind its role columns."""
    return bind_ledger(read_table(spark, data_dir, "landing_lines"))


def bind_sheets(df: DataFrame) -> DataFrame:
    """Convert a DataFrame with the ``crosstab_rows`` schema to a bound crosstab."""
    return bind_crosstab(strip_year_prefix(df, "y"), "month_name")


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``crosstab_rows`` as a bound crosstab."""
    return bind_sheets(read_table(spark, data_dir, "crosstab_rows"))
