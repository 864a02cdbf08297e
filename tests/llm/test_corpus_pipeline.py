"""Test the output of each corpus pipeline stage. The corpus and its PII are synthetic."""

import pytest

import corpus_pipeline
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import read_table
from tests.llm.made_up import (
    corpus,
    replace_random_words,
    check_passthrough_and_collect,
    generate_text,
    table,
    words,
)
from tests.support.compare import assert_same_rows

BENCHMARK_TEXT = generate_text(30, "item")
CLEAN_DOCS = {doc_id: generate_text(150 + doc_id, doc_id) for doc_id in range(30)} | {
    30: generate_text(20_000, 30)
}
LOW_QUALITY_DOCS = {doc_id: "CLICK!! ### " * doc_id for doc_id in range(40, 60)} | {
    60: None,
    61: "",
}
DUPLICATE_DOCS = {70: CLEAN_DOCS[1], 71: replace_random_words(CLEAN_DOCS[2], 1, 0)}
CONTAMINATED_DOCS = {80: f"{generate_text(100, 80)} {BENCHMARK_TEXT}"}
PII_DOCS = {90: f"{generate_text(150, 90)} kari@post.example"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    dataset_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | PII_DOCS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], len(text or ""))
        for doc_id, text in texts
    ]
    extra_fields = ("lang string", "source string", "n_chars bigint")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
    ]
    tables = {
        "documents": corpus(spark, [*rows, (None,) * 5], *extra_fields),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{dataset_dir}/{name}.parquet")
    return dataset_dir


def test_stages_produce_expected_output_and_match_full_run(spark, folder):
    # With 32 documents, a word near the email is identifying if at most one other document has it.
    pii_doc_words = words(150, 90)
    replacement_by_freq = {0: "", 1: "[WORD]"}
    doc_freq = {
        word: sum(word in text.split() for text in CLEAN_DOCS.values())
        for word in pii_doc_words[-10:]
    }
    masked_docs = {
        90: " ".join(
            replacement_by_freq.get(doc_freq.get(word), word) for word in pii_doc_words
        )
        + " [EMAIL]"
    }
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        CLEAN_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        CLEAN_DOCS | PII_DOCS,
        CLEAN_DOCS | masked_docs,
    ]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    stage_df = documents = read_table(spark, folder, "documents")
    for (_, stage), expected_texts in zip(
        filter_stages, expected_by_stage, strict=True
    ):
        stage_df = staged(stage(spark, stage_df, folder))
        assert (
            dict(check_passthrough_and_collect(stage_df, documents)) == expected_texts
        )
    assert stage_df.filter("n_chars = length(text)").count() == len(
        expected_by_stage[-1]
    )

    result = corpus_pipeline.run(spark, folder)
    assert_same_rows(result, mix_stage(spark, stage_df, folder))
    assert {row.copy_no_ for row in result.collect()} == {1, 2, 3}


def test_masks_single_document_email_and_its_identifying_terms(spark, folder):
    texts = ["ask Quillon of Fjordvik at q@post.example", "Fjordvik lies north"]
    texts += [f"ask at the end of {i}" for i in range(100)]
    documents = corpus(spark, enumerate(texts))
    result = corpus_pipeline.mask_personal_data(spark, documents, folder)
    masked_texts = [
        text for _, text in check_passthrough_and_collect(result, documents)
    ]
    assert masked_texts == ["ask  of [NAME] at [EMAIL]", *texts[1:]]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[2:])
def test_downstream_stages_handle_unfiltered_input(spark, folder, name, stage):
    result = stage(spark, read_table(spark, folder, "documents"), folder).collect()
    assert result and all(row.doc_id is not None for row in result)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_empty_input(spark, folder, name, stage):
    documents = read_table(spark, folder, "documents").filter("doc_id < 0")
    result = stage(spark, documents, folder)
    assert (
        result.collect() == []
        and result.columns[: len(documents.columns)] == documents.columns
    )
