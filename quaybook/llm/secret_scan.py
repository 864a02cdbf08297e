"""Secret scanning for text, with a random forest to filter out false positives.

A high-recall regex finds candidates: long tokens that mix character classes, and values assigned to
keywords like "password". The forest, trained on labelled findings, classifies each candidate by its
length, character transitions, dictionary coverage, path and surrounding words. Everything runs in
the JVM, using DataFrame functions and Spark ML.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quaybook.functions.literals import literal_array
from quaybook.llm.corpus import bounded_sample, drop_null_doc_ids
from quaybook.operators.joins import join_stored, join_lookup
from quaybook.sinks.scratch import staged

EXAMPLES_PER_LABEL = 50_000
MIN_PROBABILITY = 0.5
CONTEXT_CHARACTERS = 40

# Keywords that indicate credentials, non-secret identifiers and placeholder values.
CREDENTIAL_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "pass",
    "pwd",
    "secret",
    "token",
)
NON_SECRET_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "md5",
    "sha[0-9]*",
    "uuid",
)
PLACEHOLDER_WORDS = (
    "change",
    "dummy",
    "example",
    "fake",
    "insert",
    "sample",
    "test",
    "your",
)
# API key prefixes of well-known services.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "gh[opsu]_", "glpat-", "sk[-_]", "xox[abps]-")
# Path keywords that suggest sample values and live credentials, respectively.
SAMPLE_PATHS = (
    "docs?",
    "examples?",
    "fixtures?",
    "mocks?",
    "readme",
    "samples?",
    "tests?",
)
PRODUCTION_PATHS = (
    "conf",
    "config",
    "deploy",
    "env",
    "prod",
    "production",
    "secrets?",
    "settings",
)

_SHORTEST_WORD, _LONGEST_WORD = 4, 12
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_PREFIX = "|".join(KEY_PREFIXES)
_KEY_LIKE_PATTERN = (
    rf"{_PREFIX}|{_TOKEN_CHAR}*?(?:[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z])"
)
_TOKEN = rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?={_KEY_LIKE_PATTERN}){_TOKEN_CHAR}++(?:==?(?!{_TOKEN_CHAR}))?"
_CREDENTIAL_LOOKBEHIND = rf"(?<=(?i:{'|'.join(CREDENTIAL_WORDS)})[\w\"' ]{{0,12}}[=:])"
_CANDIDATE = rf"""(?:[=:]{_CREDENTIAL_LOOKBEHIND}[ \t]*+["']?(?=[^\s"',;]{{6}})([^\s"',;]++)|{_TOKEN})"""


def find_candidates(documents: DataFrame, path: Column) -> DataFrame:
    """Return candidate secrets: ``doc_id``, ``path``, ``start``, ``end``, ``value``, and the
    context ``before`` and ``after`` each one, truncated at adjacent candidates.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Label these rows with an
    ``is_secret`` column to produce the findings that ``scan_secrets`` trains on.
    """
    text, match = col("text"), col("match")
    gaps = split(text, _CANDIDATE)
    texts = drop_null_doc_ids(documents).select(
        "doc_id", path.cast("string").alias("path"), text
    )
    texts = texts.filter(text.rlike(_CANDIDATE)).select(
        "doc_id",
        "path",
        xxhash64(text).alias("version"),
        regexp_extract_all(text, lit(_CANDIDATE), 0).alias("match"),
        regexp_extract_all(text, lit(_CANDIDATE), 1).alias("assigned"),
        transform(gaps, _summarize_gap).alias("gap"),
    )
    next_gaps = F.slice("gap", 2, F.size("gap")).alias("following")
    exploded = posexplode(arrays_zip("match", "assigned", "gap", next_gaps)).alias(
        "no", "part"
    )
    matches = (
        texts.select("doc_id", "path", "version", exploded)
        .select("*", "part.*")
        .drop("part")
    )

    value = when(col("assigned") != "", col("assigned")).otherwise(match)
    running_window = Window.partitionBy("doc_id", "path", "version").orderBy("no")
    end = F.sum(col("gap.length") + F.length(match)).over(running_window)
    preceding_text = concat("gap.tail", left(match, F.length(match) - F.length(value)))
    return (
        matches.filter(match.isNotNull())
        .repartition("doc_id")
        .distinct()
        .select(
            "doc_id",
            "path",
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            right(preceding_text, lit(CONTEXT_CHARACTERS)).alias("before"),
            col("following.head").alias("after"),
        )
    )


def build_corpus_dictionary(
    documents: DataFrame, min_doc_frequency: int = 5
) -> DataFrame:
    """Return each standalone lowercase ``word`` found in at least ``min_doc_frequency`` documents,
    plus the credential and placeholder keywords."""
    word_pattern = rf"(?<![^\s])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![^\s.,])"
    doc_words = array_distinct(regexp_extract_all("text", lit(word_pattern), 0))
    counts = documents.select(explode(doc_words).alias("word")).groupBy("word").count()
    keywords = explode(literal_array([*CREDENTIAL_WORDS, *PLACEHOLDER_WORDS]))
    frequent_words = counts.filter(col("count") >= min_doc_frequency).select("word")
    return frequent_words.union(documents.sparkSession.range(1).select(keywords))


def scan_secrets(
    documents: DataFrame,
    findings: DataFrame,
    path: Column,
    dictionary: DataFrame | None = None,
    min_probability: float = MIN_PROBABILITY,
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> DataFrame:
    """Classify the rows from ``find_candidates``, adding ``probability`` and ``is_secret``.

    ``findings`` has ``path``, ``value``, ``before``, ``after`` and the label ``is_secret``; at most
    ``examples_per_label`` rows per label are used. ``dictionary`` has a ``word`` column and
    defaults to the result of ``build_corpus_dictionary``.

    Null and empty texts have no candidates, and duplicate rows are reported once. A null path or
    context is treated as empty. Findings without a value or label are ignored. Unless both classes
    are present, no model is trained: every candidate is flagged as a secret, with null probability.
    """
    dictionary = staged(
        build_corpus_dictionary(documents) if dictionary is None else dictionary
    )
    candidates = staged(find_candidates(documents, path))
    label = col("is_secret").cast("int").alias("label")
    examples = findings.select("path", "value", "before", "after", label)
    examples = staged(examples.dropna(subset=["value", "label"]).distinct())

    if examples.select("label").distinct().count() < 2:
        scored = candidates.withColumn("probability", lit(None).cast("double"))
    else:
        sample_key = xxhash64(*examples.columns)
        sample = staged(
            bounded_sample(examples, examples_per_label, sample_key, ["label"])
        )
        # The forest's bootstrap sampling depends on row order, so sort for reproducibility.
        training = (
            _with_features(sample, dictionary)
            .repartition(1)
            .sortWithinPartitions(sample_key)
        )
        model = RandomForestClassifier(numTrees=40, maxDepth=10, seed=0).fit(
            staged(training)
        )
        # Copy to drop the training summary, which holds the session and may not be serializable.
        predictions = model.copy().transform(_with_features(candidates, dictionary))
        probability = vector_to_array("probability")[1].alias("probability")
        scored = predictions.select(*candidates.columns, probability)
    is_secret = coalesce(col("probability") >= min_probability, lit(True))
    return scored.withColumn("is_secret", is_secret)


def _summarize_gap(gap: Column) -> Column:
    context_length = lit(CONTEXT_CHARACTERS)
    context_fields = [
        left(gap, context_length).alias("head"),
        right(gap, context_length).alias("tail"),
    ]
    return struct(F.length(gap).alias("length"), *context_fields)


def _with_features(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    value = col("value")
    length = greatest(F.length("value"), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def contains_any(
        column: str, words: tuple[str, ...], template: str = "(?<![a-z])({})(?![a-z])"
    ):
        return lower(coalesce(column, lit(""))).rlike(template.format("|".join(words)))

    char_classes = ("a-z", "A-Z", "0-9")
    last_word_template = r"({})\w*\W*$"
    features = [
        length,
        F.size(array_distinct(split(value, ""))) / least(length, lit(64)),
        value.rlike(f"^({_PREFIX})"),
        value.rlike("^[0-9a-fA-F]+$"),
        *(match_ratio(f"[{char_class}]") for char_class in char_classes),
        match_ratio("[^A-Za-z0-9]"),
        # Rates of transitions between character classes, and of consecutive repeated characters.
        *(
            match_ratio(f"[{src}](?=[{dst}])")
            for src in char_classes
            for dst in char_classes
            if src != dst
        ),
        match_ratio(r"(.)(?=\1)"),
        coalesce("covered", lit(0)) / length,
        contains_any("path", SAMPLE_PATHS),
        contains_any("path", PRODUCTION_PATHS),
        contains_any("before", CREDENTIAL_WORDS, last_word_template),
        contains_any("before", CREDENTIAL_WORDS, "{}"),
        *(
            contains_any(context_column, words)
            for context_column in ("before", "after")
            for words in (NON_SECRET_WORDS, PLACEHOLDER_WORDS)
        ),
    ]
    df = df.withColumn("value_hash", xxhash64(value))
    df = join_lookup(
        df, _compute_dictionary_coverage(df, dictionary), ["value_hash"], "left"
    )
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return df.withColumn("features", vector)


def _compute_dictionary_coverage(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the characters ``covered`` by dictionary words for each ``value_hash``."""
    letter_runs = regexp_extract_all(
        lower("value"), lit(f"(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).")
    )
    start, size = col("at"), col("size")
    substrings = (
        df.select("value_hash", "value")
        .distinct()
        .select("value_hash", posexplode(letter_runs).alias("at", "letters"))
        .filter(F.length("letters") >= _SHORTEST_WORD)
        .withColumn("size", explode(sequence(lit(_SHORTEST_WORD), F.length("letters"))))
        .select("value_hash", start, size, left("letters", size).alias("word"))
    )
    matched_words = join_stored(
        substrings, dictionary.select("word"), ["word"], "left_semi"
    )
    positions = array_distinct(flatten(collect_list(sequence(start, start + size - 1))))
    return matched_words.groupBy("value_hash").agg(F.size(positions).alias("covered"))
