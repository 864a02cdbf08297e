"""Streaming jobs that process incoming ledger rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from quaybook.functions.numbers import is_bad_strict_number
from quaybook.maintenance.corrections import CorrectedTotals
from quaybook.operators.ledger import (
    LINE_KEY,
    find_invalid_amount_rows,
    bind_ledger,
    derive_period,
    sales_lines,
)
from quaybook.operators.monthly import (
    PERIOD,
    TOTALS_SCHEMA,
    aggregate_monthly,
    project_monthly,
)
from quaybook.sinks.tables import KeyedTable, LogTable
from quaybook.streaming.job import (
    StreamJob,
    append_parquet,
    foreach_batch_writer,
    upsert_aggregates,
)


class MonthlyStream(StreamJob):
    """Keeps ``monthly`` consistent with the batch rollup.

    Rows with invalid numbers are written to ``monthly_rejected``. The state holds one row per
    landing month, so it stays small without a watermark.
    """

    table = "landing_lines"
    state_partitions = 4

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"year int, month int, {TOTALS_SCHEMA}"
        self.months = KeyedTable(spark, f"{output}/monthly", schema, PERIOD)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        ledger = bind_ledger(stream)
        return {
            "monthly": upsert_aggregates(
                aggregate_monthly(sales_lines(ledger)), self.months
            ),
            "rejected": append_parquet(
                find_invalid_amount_rows(ledger), f"{self.output}/monthly_rejected"
            ),
        }

    def result(self) -> DataFrame:
        return project_monthly(self.months.read())


def stream_ledger_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire ledger and return the monthly totals."""
    return MonthlyStream.replay(spark, data_dir)


class CorrectedMonthlyStream(StreamJob):
    """Maintains monthly totals per species, retracting the contributions of superseded versions.

    A line can be corrected years later, so per-line contributions are stored in a table rather than
    in executor state. Each batch shuffles only the table rows for its own lines.
    """

    table = "landing_lines"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        group_column_types = {"species_code": "string", "year": "int", "month": "int"}
        self.corrected = CorrectedTotals(spark, output, group_column_types)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": foreach_batch_writer(
                self.corrected.needed(stream), self.corrected.apply
            )
        }

    def result(self) -> DataFrame:
        return project_monthly(self.corrected.totals.read(), "species_code")


def stream_corrected_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire ledger and return the corrected monthly totals per species."""
    return CorrectedMonthlyStream.replay(spark, data_dir)


class DeduplicationStream(StreamJob):
    """Appends each distinct version of a line to ``first_copies`` exactly once.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would keep the entire ledger in
    state. It would also shuffle all duplicates of a row to one task. Instead, each batch is
    deduplicated map-side and compared with the part of the output that contains its lines.
    """

    table = "landing_lines"
    schema = (
        "document_id bigint, line_no int, version_no int, dokumenttype string, "
        "landingsdato string, rundvekt string, forstehandsverdi string"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.first_copies = LogTable(
            spark, f"{output}/first_copies", self.schema, LINE_KEY
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        projected_df = stream.select(*self.first_copies.columns)
        return {"first_copies": foreach_batch_writer(projected_df, self._apply)}

    def result(self) -> DataFrame:
        return self.first_copies.read()

    def _apply(self, batch_label: str, batch_df: DataFrame) -> None:
        existing_df = self.first_copies.versions_of(batch_df)
        self.first_copies.add(batch_label, batch_df.distinct().subtract(existing_df))


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire ledger and return the deduplicated rows."""
    return DeduplicationStream.replay(spark, data_dir)


class IntakeQualityStream(StreamJob):
    """Counts malformed and late rows in ``intake_quality``, per four-week arrival-time window.

    The window slides by one week, so the state grows by 52 small rows a year.
    """

    table = "landing_lines"
    state_partitions = 4
    schema = "window_start date, rows bigint, bad_dates bigint, bad_numbers bigint, late_rows bigint"

    def __init__(self, spark: SparkSession, output: str, late_after_days: int = 30):
        super().__init__(spark, output)
        self.late_after = make_dt_interval(lit(late_after_days))
        self.windows = KeyedTable(
            spark, f"{output}/intake_quality", self.schema, ["window_start"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        weight = col("weight_text")
        value = col("value_text")
        quality_flags = {
            "bad_dates": col("landed_at").isNull(),
            "bad_numbers": is_bad_strict_number(weight) | is_bad_strict_number(value),
            "late_rows": col("received_at") > col("landed_at") + self.late_after,
        }
        window_counts = (
            derive_period(bind_ledger(stream))
            .withColumns(quality_flags)
            .groupBy(window("received_at", "28 days", "7 days"))
            .agg(
                count("*").alias("rows"),
                *(count_if(name).alias(name) for name in quality_flags),
            )
            .withColumn("window_start", to_date("window.start"))
        )
        return {"intake_quality": upsert_aggregates(window_counts, self.windows)}

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_intake_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire ledger and return data quality metrics for each four-week window."""
    return IntakeQualityStream.replay(spark, data_dir)
