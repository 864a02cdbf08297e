"""Five-stage pipeline that turns a raw corpus into a training data mix.

Each stage takes the previous stage's output and reads any other inputs (``labels``,
``benchmark``) from the data directory. Every stage preserves its input columns, and only the
last adds one, ``copy_no``. See ``quaybook.llm`` and the individual operators for how null, empty
and duplicate rows are handled.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quaybook.llm.decontamination import drop_contaminated
from quaybook.llm.mixing import assign_cyclic_weights, mix_sources
from quaybook.llm.near_duplicates import drop_near_duplicates
from quaybook.llm.privacy import Policy, sanitise
from quaybook.llm.quality import filter_by_quality
from quaybook.llm.queries import SOURCE_WEIGHTS
from quaybook.session import build_session
from quaybook.sinks.scratch import IterationStager
from quaybook.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    labels = read_table(spark, sf_dir, "labels")
    return filter_by_quality(docs, labels, host=col("source"), path=col("lang"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group (80% 5-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5%; null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask addresses, numbers and terms that would reveal them; null texts stay null.

    After deduplication most addresses appear in a single document, so the threshold is set to 1.
    """
    return sanitise(docs, Policy(least_documents=1), length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights; null counts as a source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared directory and read by the next stage.
    Only the latest output is retained, and a stage's scratch tables are removed when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    stager = IterationStager()
    for _, stage in STAGES:
        docs = stager.staged_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write the mix as a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the table to write, which must not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
