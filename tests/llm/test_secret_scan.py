"""Tests for the secret scanner on held-out findings. All credentials here are synthetic."""

import random
import string

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quaybook.llm.secret_scan import (
    build_corpus_dictionary,
    find_candidates,
    scan_secrets,
)
from tests.llm.made_up import corpus, generate_text, table
from tests.support.compare import assert_same_rows

FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
NOUNS = (
    "harbour",
    "vessel",
    "ledger",
    "season",
    "weight",
    "office",
    "landing",
    "species",
)
TOKEN = "a1b2c3d4e5f6a7b8c9"


def generate_findings(count: int, seed: int) -> list[tuple]:
    """Generate findings where each false positive differs from a secret in one feature group."""
    rng = random.Random(seed)

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    factories = [
        lambda: (
            "app/run.py",
            "token = ",
            random_string("0123456789abcdef", 24, 40),
            True,
        ),
        lambda: (
            "app/run.py",
            "commit ",
            random_string("0123456789abcdef", 24, 40),
            False,
        ),
        lambda: (
            "tests/run.py",
            "token = ",
            random_string("0123456789abcdef", 24, 40),
            False,
        ),
        lambda: (
            "app/run.py",
            "password=",
            random_string(string.ascii_lowercase, 12, 14),
            True,
        ),
        lambda: ("app/run.py", "password=", "".join(rng.sample(NOUNS, 2)), False),
        lambda: ("app/run.py", "secret: ", random_string("XYZ01", 12, 12), True),
        lambda: (
            "app/run.py",
            "secret: ",
            "".join(sorted(random_string("XYZ01", 12, 12))),
            False,
        ),
    ]
    findings = (factories[i % len(factories)]() for i in range(count))
    return [
        (path, before, value, " and", is_secret)
        for path, before, value, is_secret in findings
    ]


def test_false_positives_are_removed_from_held_out_findings(spark):
    held_out = generate_findings(140, seed=1)
    rows = [
        (doc_id, f"{' '.join(NOUNS)} {before}{value}{after}", path)
        for doc_id, (path, before, value, after, _) in enumerate(held_out)
    ]
    rows_with_nulls = [
        (None, None, "x" * 9, None, False),
        ("a", "", None, "", True),
        ("a", "", "y", "", None),
    ]
    findings = table(
        spark, generate_findings(700, seed=2) + rows_with_nulls, FINDING_SCHEMA
    )
    result_df = scan_secrets(corpus(spark, rows, "file string"), findings, col("file"))
    predictions = {
        row.doc_id: (row.value, row.is_secret) for row in result_df.collect()
    }
    is_correct = [
        predictions[doc_id] == (finding[2], finding[4])
        for doc_id, finding in enumerate(held_out)
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_random_forest_is_serializable_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    documents = corpus(
        session, [(1, f"token = {TOKEN * 2}"), (2, f"commit {TOKEN * 2}")]
    )
    findings = table(session, generate_findings(140, seed=2), FINDING_SCHEMA)
    result_df = scan_secrets(documents, findings, lit("app/run.py"))
    assert_same_rows(result_df.select("doc_id", "is_secret"), [(1, True), (2, False)])


def test_candidates_include_offsets_and_context(spark):
    texts = [
        f'😀 API_KEY = "hunter22", {TOKEN}; Note: something',
        f"{generate_text(50_000, 0)} AKIA{'Q' * 16}",
        f"{TOKEN}={TOKEN}==",
        "password=short, averyveryverylongplainword",
        None,
        "",
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    documents = corpus(spark, [*rows, rows[0], (None, TOKEN, "a")], "file string")
    candidates = (
        find_candidates(documents, col("file")).orderBy("doc_id", "start").collect()
    )
    expected = ["hunter22", TOKEN, f"AKIA{'Q' * 16}", TOKEN, f"{TOKEN}=="]
    assert [row.value for row in candidates] == expected
    assert [texts[row.doc_id][row.start : row.end] for row in candidates] == expected
    assert (candidates[0].before, candidates[0].after) == ('😀 API_KEY = "', '", ')


def test_dictionary_uses_document_frequency_not_term_frequency(spark):
    documents = corpus(
        spark, enumerate(["harbour, once once once", "x harbour.", "a=once", None])
    )
    dictionary_df = build_corpus_dictionary(documents, 2).filter(
        col("word").isin("harbour", "once", "dummy")
    )
    assert_same_rows(dictionary_df, [("harbour",), ("dummy",)])


@pytest.mark.parametrize("texts", [[], [TOKEN]])
def test_flags_all_candidates_when_no_findings_are_labelled(spark, texts):
    result_df = scan_secrets(
        corpus(spark, enumerate(texts)), table(spark, [], FINDING_SCHEMA), lit("a")
    )
    expected = [(text, None, True) for text in texts]
    assert_same_rows(result_df.select("value", "probability", "is_secret"), expected)
