"""Unpivot a crosstab with month rows and year columns into one row per cell.

A bound crosstab has its row label in ``month_name`` and an all-digit column name for each year.
Unpivoting turns those columns into ``year`` and ``cell``.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, transform, when

from quaybook.functions.cells import (
    figure,
    is_header_label,
    is_unit_cell,
    month_number,
    parse_year_header,
)
from quaybook.functions.numbers import is_invalid_tolerant_number, tolerant_number, zero
from quaybook.operators.columns import (
    MissingColumnError,
    column_named,
    deduplicate_names,
    with_pinned_column,
)

SERIES_KEY = ("receiver_id", "origin", "year", "month")
EDITION_ORDER = ("published_at", "sheet_id", "row_no")

_YEAR_HEADER = re.compile("[0-9]+")


def find_label_header(df: DataFrame, keys: Sequence[str] = ()) -> str:
    """Return the first column name that is neither a key nor a year, regardless of its values."""
    for name in df.columns:
        if name not in keys and not _YEAR_HEADER.fullmatch(name):
            return name
    raise MissingColumnError(f"No label column among {df.columns}")


def find_year_headers(df: DataFrame) -> list[str]:
    """Return the all-digit column names. Names such as ``2025*`` do not match."""
    years = list(filter(_YEAR_HEADER.fullmatch, df.columns))
    if not years:
        raise MissingColumnError(f"No year column among {df.columns}")
    return years


def bind_crosstab(df: DataFrame, label_col: str) -> DataFrame:
    """Copy ``label_col`` to ``month_name``. Raise if it is missing or there are no year columns."""
    if label_col not in df.columns:
        raise MissingColumnError(f"No label column {label_col!r} among {df.columns}")
    find_year_headers(df)
    return df.withColumn("month_name", column_named(label_col).cast("string"))


def strip_year_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Rename ``y2024`` to ``2024``, for sources whose column names cannot start with a digit."""
    pattern = re.compile(rf"^{re.escape(prefix)}(?=[0-9]+\Z)")
    return df.toDF(*deduplicate_names(pattern.sub("", name) for name in df.columns))


def deduplicate_rows(sheets: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct sheet rows with their label, year cells and ``columns``."""
    year_cols = map(column_named, find_year_headers(sheets))
    return sheets.select(
        "sheet_id", "row_no", "month_name", *year_cols, *columns
    ).distinct()


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop repeated header rows."""
    return df.filter(~is_header_label(col("month_name")))


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month``: 1 to 12, or null if the label is not a month name."""
    return with_pinned_column(df, "month", month_number(col("month_name")))


def filter_month_rows(df: DataFrame) -> DataFrame:
    """Add ``month`` and drop the rows without one: headers, totals, notes and blanks."""
    return with_month(df).filter(col("month").isNotNull())


def unpivot_years(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the year columns into ``year`` and ``cell``, keeping ``id_cols`` and null cells."""
    year_cols = [
        column_named(name).cast("string").alias(name) for name in find_year_headers(df)
    ]
    unpivoted = df.unpivot(list(id_cols), year_cols, "year", "cell")
    return unpivoted.withColumn("year", parse_year_header(col("year")))


def drop_unit_cells(cells: DataFrame) -> DataFrame:
    """Drop individual cells that hold a unit label. Missing cells are kept."""
    return cells.filter(~is_unit_cell(col("cell")))


def unpivot_month_rows(df: DataFrame, *id_cols: str) -> DataFrame:
    """Filter to the month rows and unpivot their year columns."""
    return unpivot_years(filter_month_rows(df), *id_cols, "month")


def parse_cell_weights(cells: DataFrame) -> DataFrame:
    """Drop unit cells and parse the rest into ``weight``: 0 if missing, null if invalid."""
    return with_pinned_column(
        drop_unit_cells(cells), "weight", tolerant_number(col("cell"))
    )


def kept_cells(df: DataFrame, *id_cols: str) -> DataFrame:
    """Return the month cells that become rows of the monthly table, with their ``weight``."""
    return parse_cell_weights(unpivot_month_rows(df, *id_cols))


def find_invalid_cells(sheets: DataFrame) -> DataFrame:
    """Return month cells that are neither an amount nor a unit, with the text in ``bad_text``."""
    cells = unpivot_month_rows(sheets, "sheet_id", "row_no").filter(
        is_invalid_tolerant_number(col("cell"))
    )
    return drop_unit_cells(cells).withColumnRenamed("cell", "bad_text")


def add_monthly_defaults(cells: DataFrame) -> DataFrame:
    """Set ``value`` to 0, as crosstabs have no monetary value, and ``rows`` to 1 for each cell."""
    return cells.withColumns({"value": zero(), "rows": lit(1)})


def map_year_cells(df: DataFrame, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each year cell of a row and return an array in column order."""
    return transform(array(*map(column_named, find_year_headers(df))), func)


def aggregate_figures(
    sheets: DataFrame, keys: Sequence[str], **agg_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate figures by ``keys``, year and month with functions like ``F.min`` and ``F.max``.

    Each result is a struct of ``EDITION_ORDER`` and ``figure``; cells without an amount are
    ignored. Years are unpivoted last, so that whole rows are grouped and shuffled instead of cells.
    """

    def aggregate_year(index: int, year: str) -> Column:
        amount = col("figures")[index]
        candidate = when(
            amount.isNotNull(), struct(*EDITION_ORDER, amount.alias("figure"))
        )
        agg_exprs = (
            agg_func(candidate).alias(name) for name, agg_func in agg_funcs.items()
        )
        return struct(lit(int(year)).alias("year"), *agg_exprs)

    years = array(
        *(aggregate_year(i, year) for i, year in enumerate(find_year_headers(sheets)))
    )
    return (
        filter_month_rows(sheets)
        .withColumn("figures", map_year_cells(sheets, figure))
        .groupBy(*keys, "month")
        .agg(years.alias("years"))
        .select(*keys, "month", inline("years"))
        .dropna(subset=list(agg_funcs))
    )


def get_latest_figures(sheets: DataFrame) -> DataFrame:
    """Return the most recently published ``figure`` for each receiver, origin, year and month."""
    aggregated = aggregate_figures(sheets, ["receiver_id", "origin"], latest=F.max)
    return aggregated.select(*SERIES_KEY, "latest.figure")
