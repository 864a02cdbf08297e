"""Median polish and withheld-cell imputation for the month-by-year grids in stored sheets."""

from functools import partial, reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    sort_array,
    when,
    xxhash64,
)

from quaybook.functions.cells import figure, is_total_label, is_withheld
from quaybook.functions.numbers import zero
from quaybook.operators.columns import column_named, with_pinned_column
from quaybook.operators.crosstab import (
    SERIES_KEY,
    deduplicate_rows,
    get_latest_figures,
    unpivot_month_rows,
    unpivot_years,
    with_month,
    find_year_headers,
)
from quaybook.operators.grids import fit_grids
from quaybook.operators.joins import join_lookup
from quaybook.sinks.scratch import staged
from quaybook.sources.tables import read_sheets
from quaybook.vocabulary import TOTAL_LABEL

_POOL_KEY = ("sheet_id", "years", "has_remainder")


def median_polish(sheets: DataFrame, sweeps: int = 10) -> DataFrame:
    """Compare each positive latest figure with the value expected from its year and month effects.

    Runs Tukey's median polish on log values, per receiver and origin. A grid has at most twelve
    cells per year column, regardless of how many sheets revise it.
    """
    cells = (
        get_latest_figures(sheets)
        .filter(col("figure") > 0)
        .select(*SERIES_KEY, col("figure").cast("double").alias("rundvekt_tonn"))
    )
    fitted = fit_grids(
        cells,
        ["receiver_id", "origin"],
        partial(_median_polish, sweeps=sweeps),
        "ratio",
    )
    expected = col("rundvekt_tonn") / col("ratio")
    return fitted.select(*cells.columns, expected.alias("expected"), "ratio")


def crosstab_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run median polish on each receiver's stored sheets to highlight outlier months."""
    return median_polish(read_sheets(spark, data_dir))


def estimate_withheld(sheets: DataFrame, sweeps: int = 20) -> DataFrame:
    """Impute withheld (dotted) cells from the remainders of the row and year totals.

    Uses iterative proportional fitting. Rows that withhold the same years stay proportional to
    each other, so they are fitted as one pooled row and the result is split between them. The size
    of the fit is therefore bounded by the number of year columns, regardless of row count.
    """
    rows = staged(_rows_with_withheld_cells(sheets))
    pools = (
        rows.groupBy(*_POOL_KEY)
        .agg(F.sum("mass").alias("pool_mass"))
        .select("*", xxhash64("years", "has_remainder").alias("pool"))
        .withColumn("year", explode("years"))
        .join(_year_remainders(sheets), ["sheet_id", "year"], "left")
    )
    fitted = fit_grids(
        pools, ["sheet_id"], partial(_rake, sweeps=sweeps), "pool_estimate"
    )
    is_constrained = col("has_remainder") | col("year_remainder").isNotNull()
    share = when(is_constrained, col("pool_estimate") / col("pool_mass"))
    shares = fitted.select(*_POOL_KEY, "year", share.alias("share"))
    estimate = col("mass") * col("share")
    return join_lookup(rows, shares, _POOL_KEY).select(
        "sheet_id", "row_no", "year", "month", estimate.alias("estimate")
    )


def withheld_cell_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every withheld cell in the stored sheets; null where no total constrains it."""
    return estimate_withheld(read_sheets(spark, data_dir))


def _rows_with_withheld_cells(sheets: DataFrame) -> DataFrame:
    """Return month rows that have withheld ``years``, with ``mass`` set to the remainder or 1."""
    has_withheld = reduce(
        or_, (is_withheld(column_named(year)) for year in find_year_headers(sheets))
    )
    row_cols = ["sheet_id", "row_no", TOTAL_LABEL]
    cells = unpivot_month_rows(
        deduplicate_rows(sheets.filter(has_withheld), TOTAL_LABEL), *row_cols
    )
    withheld_year = when(is_withheld(col("cell")), col("year"))
    remainder = _positive_remainder(col("total"), col("stated"))
    return (
        with_pinned_column(cells, "figure", figure(col("cell")))
        .groupBy(*row_cols, "month")
        .agg(
            sort_array(collect_list(withheld_year)).alias("years"),
            F.sum("figure").alias("stated"),
        )
        .transform(with_pinned_column, "total", figure(col(TOTAL_LABEL)))
        .withColumn("has_remainder", remainder.isNotNull())
        .select(
            *_POOL_KEY, "row_no", "month", coalesce(remainder, lit(1.0)).alias("mass")
        )
    )


def _year_remainders(sheets: DataFrame) -> DataFrame:
    """Return the remainder of each sheet's first totals row, for years with withheld cells."""
    rows = with_month(deduplicate_rows(sheets)).withColumn(
        "total_row_no", when(is_total_label(col("month_name")), col("row_no"))
    )
    cells = unpivot_years(rows, "sheet_id", "month", "total_row_no")
    is_month = col("month").isNotNull()
    remainder = _positive_remainder(
        min_by("figure", "total_row_no"), F.sum(when(is_month, col("figure")))
    )
    return (
        with_pinned_column(cells, "figure", figure(col("cell")))
        .groupBy("sheet_id", "year")
        .agg(when(bool_or(is_withheld(col("cell"))), remainder).alias("year_remainder"))
        .dropna()
    )


def _positive_remainder(total: Column, reported_sum: Column) -> Column:
    remainder = total - coalesce(reported_sum, zero())
    return when(remainder > 0, remainder.cast("double"))


def _median_polish(cells: pd.DataFrame, sweeps: int) -> pd.Series:
    residual = np.log(cells["rundvekt_tonn"])
    margins = [cells.groupby(["grid", name]).ngroup() for name in ("year", "month")]
    for margin in margins * sweeps:
        residual = residual - residual.groupby(margin).transform("median")
    return np.exp(residual)


def _rake(cells: pd.DataFrame, sweeps: int) -> pd.Series:
    estimate = cells["pool_mass"]
    margins = [
        (
            cells.groupby(["grid", "pool"]).ngroup(),
            estimate.where(cells["has_remainder"]),
        ),
        (cells.groupby(["grid", "year"]).ngroup(), cells["year_remainder"]),
    ]
    for margin, target in margins * sweeps:
        estimate = estimate * (target / np.bincount(margin, estimate)[margin]).fillna(
            1.0
        )
    return estimate
