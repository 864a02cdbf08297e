"""Monitor the ledger stream for landing notes with no matching sales note by the deadline."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    make_dt_interval,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from quaybook.operators.joins import join_lookup
from quaybook.operators.ledger import bind_ledger, derive_period, is_document_type
from quaybook.sinks.scratch import staged
from quaybook.sinks.tables import DELETED, KeyedTable, LogTable
from quaybook.streaming.job import StreamJob, foreach_batch_writer
from quaybook.vocabulary import LANDING_NOTE_CODE

_LANDING_KEY_COLUMNS = ["vessel_id", "receiver_id", "landing_day"]
_NOTE_COLUMNS = ["document_id", *_LANDING_KEY_COLUMNS]
_NOTE_SCHEMA = (
    "document_id bigint, vessel_id bigint, receiver_id bigint, landing_day date"
)


class UnsettledNotesStream(StreamJob):
    """Maintains ``overdue``, the landing notes whose deadline passed without a matching sale.

    Stream time is the maximum ``received_at`` seen so far. A watermarked join would drop late rows
    and could not retract an alert, so ``sightings`` stores when each note and each landing's sale
    was first received. Each batch re-evaluates the landings it references and those that just
    became due. It reads only their landing days, and finds newly due landings by ``due_day``, which
    increases with stream time.
    """

    table = "landing_lines"

    def __init__(self, spark: SparkSession, output: str, days_to_settle: int = 14):
        super().__init__(spark, output)
        self.grace = make_dt_interval(lit(days_to_settle))
        time_fields = (
            "first_received timestamp_ntz, last_received timestamp_ntz, due_day date"
        )
        self.sightings = LogTable(
            spark,
            f"{output}/sightings",
            f"{_NOTE_SCHEMA}, {time_fields}",
            _LANDING_KEY_COLUMNS[::-1],
        )
        self.overdue = KeyedTable(
            spark,
            f"{output}/overdue",
            f"{_NOTE_SCHEMA}, noted_at timestamp_ntz",
            _NOTE_COLUMNS,
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "overdue": foreach_batch_writer(
                _extract_note_and_sale_events(bind_ledger(stream)), self._apply
            )
        }

    def result(self) -> DataFrame:
        return self.overdue.read()

    def _apply(self, batch_label: str, events: DataFrame) -> None:
        if self.overdue.has(batch_label):
            return
        committed_labels = self.overdue.labels
        previous_time = (
            self._time_after(committed_labels[-1])
            if committed_labels
            else lit(None).cast("timestamp_ntz")
        )
        deadline = when(
            col("document_id").isNotNull(), F.min("received_at") + self.grace
        )
        arrival_times = events.groupBy(*_NOTE_COLUMNS).agg(
            F.min("received_at").alias("first_received"),
            greatest(F.max("received_at"), previous_time).alias("last_received"),
            to_date(deadline).alias("due_day"),
        )
        self.sightings.add(batch_label, arrival_times)
        self.overdue.add(
            batch_label,
            self._verdicts(batch_label, previous_time, self._time_after(batch_label)),
        )

    def _time_after(self, batch_label: str) -> Column:
        """Return the stream time after a batch. Each batch carries the previous maximum forward."""
        (stream_time,) = (
            self.sightings.history(batch_label)
            .agg(F.max("last_received").cast("string"))
            .first()
        )
        return lit(stream_time).cast("timestamp_ntz")

    def _verdicts(
        self, batch_label: str, previous_time: Column, current_time: Column
    ) -> DataFrame:
        """Return the due notes this batch may affect, with settled notes marked as deleted."""
        is_note = col("document_id").isNotNull()
        first_received = col("first_received")
        # Parquet predicate pushdown works on dates, but not on timestamp_ntz columns.
        newly_due = self.sightings.read().filter(
            col("due_day").between(
                previous_time.cast("date"), current_time.cast("date")
            )
            & first_received.between(
                previous_time - self.grace, current_time - self.grace
            )
        )
        landing_keys = (
            self.sightings.history(batch_label)
            .union(newly_due)
            .select(*_LANDING_KEY_COLUMNS)
        )
        landing_keys = staged(landing_keys.dropna().distinct())
        candidate_events = self.sightings.versions_of(landing_keys)
        matched_events = staged(
            join_lookup(
                candidate_events, landing_keys, _LANDING_KEY_COLUMNS, "left_semi"
            )
        )
        due_events = matched_events.filter(
            is_note & (first_received < current_time - self.grace)
        )
        due_notes = due_events.groupBy(*_NOTE_COLUMNS).agg(
            F.min(first_received).alias("noted_at")
        )
        first_sales = (
            matched_events.filter(~is_note)
            .groupBy(*_LANDING_KEY_COLUMNS)
            .agg(F.min(first_received).alias("sold_at"))
        )
        is_settled = coalesce(
            col("sold_at") <= col("noted_at") + self.grace, lit(False)
        )
        return join_lookup(
            due_notes, first_sales, _LANDING_KEY_COLUMNS, "left"
        ).withColumn(DELETED, is_settled)


def stream_unsettled_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire ledger and return the overdue landing notes."""
    return UnsettledNotesStream.replay(spark, data_dir)


def _extract_note_and_sale_events(ledger: DataFrame) -> DataFrame:
    """Map ledger rows to landing note and sale events. Sale events have a null ``document_id``.

    All other rows still advance stream time, and are null in every column except ``received_at``.
    """
    dated_df = derive_period(ledger).withColumn("landing_day", to_date("landed_at"))
    has_landing_key = reduce(
        and_, (col(name).isNotNull() for name in _LANDING_KEY_COLUMNS)
    )
    classified_df = dated_df.withColumns(
        {
            "is_note": has_landing_key & is_document_type(LANDING_NOTE_CODE),
            "is_sale": has_landing_key & is_document_type(),
        }
    )
    is_note = col("is_note")
    is_sale = col("is_sale")
    return classified_df.select(
        when(is_note, col("document_id")).alias("document_id"),
        *(
            when(is_note | is_sale, col(name)).alias(name)
            for name in _LANDING_KEY_COLUMNS
        ),
        "received_at",
    )
