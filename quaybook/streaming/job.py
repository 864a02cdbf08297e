"""Shared source, checkpoint and trigger handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quaybook.session import setting
from quaybook.sinks.filesystem import is_folder
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope
from quaybook.sinks.tables import KeyedTable
from quaybook.sources.tables import SCHEMAS, table_path

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files into tables in the ``output`` directory.

    Checkpoints are stored in the same directory. A restarted job resumes from them, and a replayed
    batch skips the steps it already committed. Jobs do not use watermarks, because ledger rows must
    be counted no matter how late they arrive.
    """

    table: str

    # Spark maintains and commits one state store per shuffle partition, even if it is nearly empty.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers for a stream of ``table`` rows, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        source: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 10_000,
    ) -> list[StreamingQuery]:
        """Poll ``source`` at an interval like ``"1 minute"``, or default to ``availableNow``."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self._watched(source)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.output}/_checkpoints"
        num_partitions = self.state_partitions or self.spark.conf.get(
            _SHUFFLE_PARTITIONS
        )
        with setting(self.spark, _SHUFFLE_PARTITIONS, num_partitions):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def run(
        self,
        source: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 10_000,
    ) -> DataFrame:
        """Run the job until it terminates and return the result. Stop all queries if one fails."""
        queries = self.start(source, trigger_interval, files_per_batch)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()
        return self.result()

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the entire source table into a new scratch directory and return the result."""
        return cls(spark, create_scratch_folder(spark)).run(
            table_path(data_dir, cls.table)
        )

    def _watched(self, source: str) -> str:
        """Convert a single-file path to a glob, since Spark only streams directories and globs."""
        if is_folder(self.spark, source):
            return source
        parent_dir, separator, filename = source.rpartition("/")
        return f"{parent_dir}{separator}{{{filename}}}"


def foreach_batch_writer(
    stream: DataFrame, batch_fn: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Call ``batch_fn`` on each micro-batch with a label that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(f"batch {batch_id}", batch_df)

    return stream.writeStream.foreachBatch(process_batch)


def upsert_aggregates(aggregates_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each micro-batch's updated groups from a streaming aggregation into ``table``."""

    def upsert_batch(batch_label: str, updates_df: DataFrame) -> None:
        if table.has(batch_label):
            # Spark only commits the aggregation state if the replayed batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_label, updates_df)

    return foreach_batch_writer(aggregates_df, upsert_batch).outputMode("update")


def append_parquet(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet table using Spark's built-in exactly-once file sink."""
    return stream.writeStream.format("parquet").option("path", path)
