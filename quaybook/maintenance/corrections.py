"""Apply corrections incrementally to the ledger and its monthly totals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, struct, when

from quaybook.concurrency import run_concurrently
from quaybook.functions.numbers import NUMBER_TYPE
from quaybook.maintenance.loads import split_into_yearly_loads
from quaybook.operators.groups import find_upserts
from quaybook.operators.ledger import (
    LINE_KEY,
    ROLE_COLUMNS,
    VERSION_ORDER,
    bind_ledger,
    parse_rows,
)
from quaybook.operators.monthly import (
    PERIOD,
    TOTALS_SCHEMA,
    published_totals,
    summed_totals,
)
from quaybook.sinks.scratch import create_scratch_folder, scratch_scope
from quaybook.sinks.tables import DELETED, KeyedTable
from quaybook.sources.tables import read_table


@scratch_scope()
def upsert_extracts(raw: DataFrame, output: str) -> DataFrame:
    """Upsert each extract into ``<output>/current_lines``, keeping the latest row per line.

    A late-arriving old version never overwrites a newer one, so extract order does not matter.
    """
    table = KeyedTable(
        raw.sparkSession, f"{output}/current_lines", raw.schema, LINE_KEY
    )
    for load in split_into_yearly_loads(raw, col("extract_year"), "received_at"):
        table.add_newest(load.label, load.rows, VERSION_ORDER)
    return table.read()


def ledger_upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ledger's extracts and return the latest stored row for each line."""
    text_columns = ["dokumenttype", "landingsdato", "rundvekt", "forstehandsverdi"]
    raw = read_table(spark, data_dir, "landing_lines")
    return upsert_extracts(
        raw.select(*LINE_KEY, *VERSION_ORDER, "extract_year", *text_columns),
        create_scratch_folder(spark),
    )


class CorrectedTotals:
    """Per-group totals of the current sales lines, updated incrementally as corrections arrive.

    ``<output>/lines`` stores each line's current contribution as ``sale`` and the contribution it
    replaced as ``withdrawn``. ``<output>/totals`` stores the sums and is updated from that table
    one load at a time, so a job that fails between the two writes can recover without its input.
    """

    def __init__(
        self, spark: SparkSession, output: str, group_types: Mapping[str, str]
    ):
        """``group_types`` maps the name of each grouping column to its SQL type."""
        self.groups = list(group_types)
        group_schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in group_types.items()
        )
        sale_type = f"struct<{group_schema}, weight {NUMBER_TYPE}, value {NUMBER_TYPE}>"
        line_schema = (
            "document_id bigint, line_no int, version_no int, received_at timestamp_ntz, "
            f"extract_year int, sale {sale_type}, withdrawn {sale_type}"
        )
        total_schema = (
            f"{group_schema}, {TOTALS_SCHEMA}, action string, extract_year int"
        )
        self.lines = KeyedTable(spark, f"{output}/lines", line_schema, LINE_KEY)
        self.totals = KeyedTable(spark, f"{output}/totals", total_schema, self.groups)

    def needed(self, raw: DataFrame) -> DataFrame:
        """Select the columns required for a merge from raw ledger rows."""
        dimension_columns = [name for name in self.groups if name not in PERIOD]
        columns = [
            *LINE_KEY,
            *VERSION_ORDER,
            "extract_year",
            *ROLE_COLUMNS,
            *dimension_columns,
        ]
        return bind_ledger(raw).select(*columns)

    def apply(self, label: str, batch_df: DataFrame) -> None:
        """Merge rows returned by ``needed`` into the lines and totals tables."""
        self.record(label, batch_df)
        self.settle()

    def record(self, label: str, batch_df: DataFrame) -> None:
        """Upsert rows returned by ``needed`` into the lines table, parsing only the upserts."""
        if self.lines.has(label):
            return
        existing_df = self.lines.versions_of(batch_df).select(
            *LINE_KEY, *VERSION_ORDER, "sale"
        )
        upserts_df = find_upserts(batch_df, existing_df, LINE_KEY, VERSION_ORDER)
        change_columns = {
            "sale": when(col("is_sale"), struct(*self.groups, "weight", "value")),
            "withdrawn": col("previous.sale"),
        }
        self.lines.add(label, parse_rows(upserts_df).withColumns(change_columns))

    def settle(self) -> None:
        """Apply pending line changes to the totals. The next load may be recorded concurrently."""
        for label in self.totals.behind(self.lines):
            self.totals.add(label, self._total_changes(self.lines.history(label)))

    def _total_changes(self, lines_df: DataFrame) -> DataFrame:
        def has_net_change(name: str) -> Column:
            return F.sum(when(col("action").isNull(), col(name))) != 0

        sales_by_sign = create_map(lit(1), "sale", lit(-1), "withdrawn")
        deltas_df = (
            lines_df.select(
                "extract_year", explode(sales_by_sign).alias("rows", "line")
            )
            .filter(col("line").isNotNull())
            .select("extract_year", "rows", "line.*")
            .withColumns(
                {name: col(name) * col("rows") for name in ("weight", "value")}
            )
        )
        existing_df = self.totals.read().drop("extract_year")
        is_empty = col("rows") == 0
        action = (
            when(col("is_new"), "insert").when(is_empty, "delete").otherwise("update")
        )
        return (
            deltas_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self.groups)
            .agg(
                *summed_totals(),
                F.max("extract_year").alias("extract_year"),
                (count("action") == 0).alias("is_new"),
                (
                    has_net_change("weight")
                    | has_net_change("value")
                    | has_net_change("rows")
                ).alias("is_changed"),
            )
            .filter("is_changed")
            .withColumns({"action": action, DELETED: is_empty})
        )


@scratch_scope()
def merge_monthly_loads(raw: DataFrame, output: str) -> KeyedTable:
    """Apply the extracts in ascending order to the stored, corrected monthly totals.

    A load is merged by appending the months it changes, so the returned table's ``history`` is the
    change log and is always consistent with ``read``.
    """
    monthly_totals = CorrectedTotals(
        raw.sparkSession, output, {"year": "int", "month": "int"}
    )
    for load in split_into_yearly_loads(
        monthly_totals.needed(raw), col("extract_year"), "received_at"
    ):
        run_concurrently(
            monthly_totals.settle, partial(monthly_totals.record, load.label, load.rows)
        )
    monthly_totals.settle()
    return monthly_totals.totals


def monthly_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of the months inserted, updated or deleted by each ledger extract."""
    raw = read_table(spark, data_dir, "landing_lines")
    change_log_df = merge_monthly_loads(raw, create_scratch_folder(spark)).history()
    return change_log_df.select("extract_year", *PERIOD, "action", *published_totals())
