"""Classify the date, code, weight and value columns of an extract using only cell values."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    length,
    lit,
    log10,
    rint,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from quaybook.functions.dates import parse_timestamp_utc
from quaybook.functions.faults import fault_name
from quaybook.functions.literals import literal_array
from quaybook.functions.numbers import strict_number
from quaybook.operators.columns import with_pinned_column
from quaybook.sinks.scratch import staged
from quaybook.sources.archives import archive_records, filter_yearly_extracts
from quaybook.sources.deliveries import Deliveries
from quaybook.sources.records import explode_cells
from quaybook.sources.tables import read_table
from quaybook.vocabulary import ColumnAliases

ROLES = ("other", *ColumnAliases._fields)


def extract_column_features(archives: DataFrame) -> DataFrame:
    """Return one row of ``features`` and ``label`` per column of each non-empty archive.

    The label is the index in ``ROLES`` implied by the header. Features are sums and means, so they
    are independent of headers and ordering, and can be merged across tasks reading one archive.
    """
    role_positions = array(*(f"{role}_no" for role in ColumnAliases._fields))
    records = archive_records(archives).filter(col("record_no").isNotNull())
    cell = col("cell")
    cells = (
        explode_cells(
            records.withColumn("bound", role_positions),
            "archive_id",
            "extract_year",
            "fault_rank",
            "bound",
        )
        .withColumn("label", array_position("bound", col("column_no")).cast("int"))
        .transform(
            with_pinned_column, "number", when(cell.isNotNull(), _as_double(cell))
        )
        .transform(
            with_pinned_column, "is_date", col("number").isNull() & _is_date(cell)
        )
    )
    return cells.groupBy("archive_id", "extract_year", "column_no", "label").agg(
        fault_name(F.min("fault_rank")).alias("fault"),
        array(
            *(coalesce(feature, lit(0.0)) for feature in _build_feature_columns())
        ).alias("features"),
    )


def predict_roles(archives: Deliveries, test_start_year: int = 2025) -> DataFrame:
    """Predict column roles for archives with unrecognized headers and for a held-out test set.

    A random forest is trained on valid archives with an extract year before ``test_start_year``;
    later ones form the test set. Per archive, only the highest-confidence column keeps each role.
    """
    features = staged(extract_column_features(filter_yearly_extracts(archives)))
    vectors = features.withColumn("vector", array_to_vector("features"))
    is_valid = col("fault").isNull()
    is_test_year = col("extract_year") >= test_start_year
    subset = when(is_valid & is_test_year, "test").when(
        col("fault") == "missing_column", "unbound"
    )
    inference_df = vectors.withColumn("subset", subset).filter(
        col("subset").isNotNull()
    )
    scored = _classify(vectors.filter(is_valid & ~is_test_year), inference_df)

    rank_window = Window.partitionBy("archive_id", "guess").orderBy(
        desc("certainty"), "features"
    )
    predicted = when(row_number().over(rank_window) == 1, col("guess")).otherwise(0)
    role_names = literal_array(ROLES)
    return scored.select(
        "archive_id",
        "column_no",
        "subset",
        get(role_names, "label").alias("known_role"),
        get(role_names, predicted).alias("predicted_role"),
    )


def column_role_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict column roles for archives with unknown headers and for those from 2025 onward."""
    return predict_roles(read_table(spark, data_dir, "extract_archives"))


def _classify(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        return inference_df.withColumns({"guess": lit(0), "certainty": lit(0.0)})
    classifier = RandomForestClassifier(
        featuresCol="vector", numTrees=20, maxDepth=7, seed=0
    )
    prediction_cols = {
        "guess": col("prediction").cast("int"),
        "certainty": array_max(vector_to_array("probability")),
    }
    # copy() drops the training summary, which references the session and may not be serializable.
    return (
        classifier.fit(train_df)
        .copy()
        .transform(inference_df)
        .withColumns(prediction_cols)
    )


def _build_feature_columns() -> list[Column]:
    cell, number = col("cell"), col("number")
    magnitude = log10(F.abs(number) + 0.001)

    def fraction_of_non_null(condition: Column) -> Column:
        return try_divide(count_if(condition), count(cell))

    return [
        count(cell) / count("*"),
        fraction_of_non_null(col("is_date")),
        fraction_of_non_null(number.isNotNull()),
        fraction_of_non_null(number == 0),
        fraction_of_non_null(number == 1),
        fraction_of_non_null(number.isin(2, 3)),
        fraction_of_non_null(number != rint(number)),
        fraction_of_non_null(cell.startswith("0") & (number >= 1)),
        avg(length(cell)),
        stddev_pop(length(cell)),
        avg(magnitude),
        stddev_pop(magnitude),
        F.max(magnitude),
    ]


def _as_double(cell: Column) -> Column:
    return strict_number(cell).cast("double")


def _is_date(cell: Column) -> Column:
    return parse_timestamp_utc(cell).isNotNull()
