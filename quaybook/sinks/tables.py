"""Parquet tables updated through atomic, idempotent commits, called steps.

Each step writes only its own rows to a new directory, followed by a commit marker. Readers see only
committed steps, so an interrupted job exposes no partial writes. Labels that are already committed
are skipped, so a restarted job adds no duplicates. Each table supports a single writer at a time.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quaybook.operators.columns import empty_dataframe
from quaybook.operators.groups import last_per_key, find_upserts
from quaybook.operators.joins import prefilter_by_keys
from quaybook.sinks.filesystem import list_folder, put_marker

DELETED = "is_deleted"

# Tiered compaction keeps reads fast: this many steps are compacted into one at each tier.
# Each row is therefore rewritten only a few times, even in a long-running stream.
STEPS_PER_FOLD = 30

# Lookups read whole Parquet pages, so tables sorted by key use small pages.
_ROWS_PER_PAGE = 1_000

_STEP_NO = "step_no"
_COMPACTION_PREFIX = "(fold) "


class _Step(NamedTuple):
    number: int
    attempt: str
    label: str

    @classmethod
    def from_marker(cls, marker: str) -> "_Step":
        number, attempt, label = marker.split("-", 2)
        return cls(int(number), attempt, unquote(label))

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.attempt}"

    @property
    def marker(self) -> str:
        return f"{self.folder}-{quote(self.label, safe='')}"


class LogTable:
    """An append-only table whose files are sorted by the first of ``keys`` for fast lookups."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        fields = list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        self.columns = [field.name for field in fields]
        self._schema = (
            StructType(fields).add(DELETED, "boolean").add(_STEP_NO, "integer")
        )
        self._labelled: dict[str, _Step] = {}
        self._unfolded: list[_Step] = []
        for marker in list_folder(spark, f"{path}/_steps"):
            self._note(_Step.from_marker(marker))

    @property
    def labels(self) -> list[str]:
        """The labels of the committed steps, in commit order."""
        return list(self._labelled)

    def has(self, label: str) -> bool:
        """Return whether a step with this label has been committed."""
        return label in self._labelled

    def behind(self, upstream: "LogTable") -> list[str]:
        """Return the labels committed in ``upstream`` but not in this table, in commit order."""
        return [label for label in upstream.labels if not self.has(label)]

    def add(self, label: str, rows: DataFrame) -> None:
        """Commit ``rows`` as one step, unless this label is already committed."""
        if self.has(label):
            return
        self._write(label, rows)
        step_count = len(self._labelled)
        while step_count % STEPS_PER_FOLD == 0:
            rows = self._combine(self._unfolded[-STEPS_PER_FOLD:])
            compacted_df = (
                rows.repartitionByRange(*self.keys)
                if self.keys
                else rows.hint("rebalance")
            )
            self._write(f"{_COMPACTION_PREFIX}{STEPS_PER_FOLD}", compacted_df)
            step_count //= STEPS_PER_FOLD

    def read(self) -> DataFrame:
        """Read the current snapshot of the table from its committed steps."""
        return self._combine(self._unfolded).filter(~col(DELETED)).select(*self.columns)

    def history(self, label: str | None = None) -> DataFrame:
        """Return rows as originally written, for all steps or only the one with ``label``."""
        steps = (
            list(self._labelled.values()) if label is None else [self._labelled[label]]
        )
        return self._read(steps).select(*self.columns)

    def versions_of(self, rows: DataFrame) -> DataFrame:
        """Read stored versions to compare with incoming ``rows``, pruning the scan by their keys.

        The result contains at least the current rows for those keys. It may also contain superseded
        rows and other keys, so it is intended for tables without deletes.
        """
        return prefilter_by_keys(
            self._read(self._unfolded).select(*self.columns), rows, self.keys
        )

    def folded_folders(self) -> list[str]:
        """List directories superseded by compaction, safe to delete if ``history`` is not needed.

        The latest steps are always excluded because downstream tables may lag behind.
        """
        retained = {*self._unfolded, *list(self._labelled.values())[-STEPS_PER_FOLD:]}
        steps = map(_Step.from_marker, list_folder(self.spark, f"{self.path}/_steps"))
        latest = max((step.number for step in retained), default=0)
        return [
            f"{self.path}/{s.folder}"
            for s in steps
            if s not in retained and s.number < latest
        ]

    def _combine(self, steps: Sequence[_Step]) -> DataFrame:
        return self._read(steps)

    def _read(self, steps: Sequence[_Step]) -> DataFrame:
        if not steps:
            return empty_dataframe(self.spark, self._schema)
        paths = [f"{self.path}/{step.folder}" for step in steps]
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _write(self, label: str, rows: DataFrame) -> None:
        step_no = self._unfolded[-1].number + 1 if self._unfolded else 1
        step = _Step(step_no, uuid.uuid4().hex, label)
        is_deleted = col(DELETED) if DELETED in rows.columns else lit(False)
        df = rows.select(
            *self.columns, is_deleted.alias(DELETED), lit(step_no).alias(_STEP_NO)
        )
        df = df.to(self._schema.toNullable())
        writer = df.write
        if self.keys:
            writer = df.sortWithinPartitions(self.keys[0]).write
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.parquet(f"{self.path}/{step.folder}")
        put_marker(self.spark, f"{self.path}/_steps/{step.marker}")
        self._note(step)

    def _note(self, step: _Step) -> None:
        if step.label.startswith(_COMPACTION_PREFIX):
            del self._unfolded[-int(step.label.removeprefix(_COMPACTION_PREFIX)) :]
        else:
            self._labelled[step.label] = step
        self._unfolded.append(step)


class KeyedTable(LogTable):
    """A merge-on-read changelog table that returns one row per key.

    Each added row is an upsert for its key, or a tombstone if ``is_deleted`` is true.
    Write cost therefore scales with the number of changes rather than the table size.
    """

    def add_newest(self, label: str, rows: DataFrame, order: Sequence[str]) -> None:
        """Upsert the latest row per key by ``order`` if it is newer than any stored version."""
        if not self.has(label):
            stored_df = self.versions_of(rows).select(*self.keys, *order)
            self.add(
                label,
                find_upserts(rows.select(*self.columns), stored_df, self.keys, order),
            )

    def _combine(self, steps: Sequence[_Step]) -> DataFrame:
        rows = self._read(steps)
        return last_per_key(rows, self.keys, [_STEP_NO]) if len(steps) > 1 else rows
