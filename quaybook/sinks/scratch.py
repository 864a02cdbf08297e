"""Intermediate tables staged on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quaybook.sinks.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack] = ContextVar("scratch scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch directory, deleted on ``scratch_scope`` or application exit."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this block or decorated job when it exits."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read them back.

    This truncates the lineage, lets multiple consumers share one computation, and gives the planner
    accurate size statistics for choosing broadcast joins.
    """
    return IterationStager().staged(rows)


def staged_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch tables."""
    return IterationStager().staged_result(spark, compute)


class IterationStager:
    """Materializes each loop iteration's result and deletes the previous one."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def staged(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as the next iteration's result."""
        return self.staged_result(rows.sparkSession, lambda: rows)

    def staged_result(
        self, spark: SparkSession, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Compute and materialize the next iteration, then delete its intermediate tables."""
        previous_folder, self._folder = self._folder, _create_temp_folder(spark)
        path = f"{self._folder.path}/rows"
        with scratch_scope():
            rows = compute()
            rows.write.parquet(path)
        if previous_folder:
            previous_folder.remove()
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark))
    if cleanup_stack := _scope.get(None):
        cleanup_stack.callback(folder.remove)
    return folder
