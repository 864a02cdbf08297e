"""Audits of receivers' stored sheets against their own totals and against the ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from quaybook.functions.cells import (
    figure,
    is_header_label,
    is_nil,
    is_total_label,
    is_unit_cell,
    is_unreported,
    is_withheld,
)
from quaybook.functions.literals import literal_array
from quaybook.functions.numbers import SUM_TYPE, tolerant_number, zero
from quaybook.operators.columns import with_pinned_column
from quaybook.operators.crosstab import (
    deduplicate_rows,
    get_latest_figures,
    filter_month_rows,
    map_year_cells,
    unpivot_years,
    with_month,
    find_year_headers,
)
from quaybook.operators.joins import join_lookup
from quaybook.operators.ledger import current_sales_lines
from quaybook.operators.monthly import PERIOD
from quaybook.sources.tables import read_ledger, read_sheets
from quaybook.vocabulary import TOTAL_LABEL


def classify_cells(sheets: DataFrame) -> DataFrame:
    """Classify each year cell, distinguishing blanks and dot placeholders from true zeros."""
    cell, number = col("cell"), col("number")
    row_status = when(is_header_label(col("month_name")), "header_row").when(
        col("month").isNull(), "other_row"
    )
    cell_status = (
        when(is_unreported(cell), "unreported")
        .when(is_withheld(cell), "withheld")
        .when(is_nil(cell), "nil")
        .when(number.isNotNull(), "number")
        .when(is_unit_cell(cell), "unit")
        .otherwise("bad")
    )
    rows = with_month(deduplicate_rows(sheets)).withColumn("row_status", row_status)
    weight = when(col("status").isin("number", "nil"), number.cast("double"))
    return (
        unpivot_years(rows, "sheet_id", "row_no", "month", "row_status")
        .transform(with_pinned_column, "number", tolerant_number(cell))
        .withColumn("status", coalesce("row_status", cell_status))
        .select("sheet_id", "row_no", *PERIOD, "status", weight.alias("rundvekt_tonn"))
    )


def crosstab_cell_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every year cell in the stored sheets, including non-numeric cells."""
    return classify_cells(read_sheets(spark, data_dir))


def find_mismatched_totals(sheets: DataFrame) -> DataFrame:
    """Return the stated row and year totals that differ from the sum of their month cells.

    Missing cells count as zero. A total is skipped if it or any input is withheld or unparseable.
    """
    checks = _build_row_total_checks(sheets).unionByName(
        _build_year_total_checks(sheets)
    )
    amounts = {
        "stated": col("stated"),
        "computed": col("computed"),
        "difference": col("stated") - col("computed"),
    }
    mismatches = checks.filter(amounts["difference"] != 0).distinct()
    return mismatches.withColumns(
        {name: amount.cast("double") for name, amount in amounts.items()}
    )


def crosstab_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals in the stored sheets that indicate missing, duplicated or mistyped months."""
    return find_mismatched_totals(read_sheets(spark, data_dir))


def reconcile(
    ledger: DataFrame, sheets: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Compare each receiver's monthly weight in current sales lines and latest crosstab figures."""
    keys = ["receiver_id", *PERIOD]
    lines = current_sales_lines(ledger, "receiver_id").filter(
        col("receiver_id").isNotNull()
    )
    monthly_totals = (
        lines.select(*keys, "weight")
        .unionByName(
            get_latest_figures(sheets).select(*keys, "figure"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(F.sum("weight").alias("sold"), F.sum("figure").alias("stated"))
    )
    ledger_weight = col("sold")
    crosstab_weight = col("stated")
    difference = coalesce(ledger_weight, zero()) - coalesce(crosstab_weight, zero())
    max_abs_weight = greatest(F.abs(ledger_weight), F.abs(crosstab_weight))
    status = (
        when(F.abs(difference) * 100 <= max_abs_weight * tolerance_percent, "match")
        .when(crosstab_weight.isNull(), "ledger_only")
        .when(ledger_weight.isNull(), "crosstab_only")
        .otherwise("differs")
    )
    return monthly_totals.select(
        *keys,
        ledger_weight.cast("double").alias("ledger_weight"),
        crosstab_weight.cast("double").alias("crosstab_weight"),
        difference.cast("double").alias("difference"),
        status.alias("status"),
    )


def ledger_crosstab_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the stored sheets."""
    return reconcile(read_ledger(spark, data_dir), read_sheets(spark, data_dir))


def _build_row_total_checks(sheets: DataFrame) -> DataFrame:
    row_sum = aggregate(
        map_year_cells(sheets, _cell_contribution),
        zero().cast(SUM_TYPE),
        lambda acc, x: acc + x,
    )
    return (
        with_pinned_column(
            filter_month_rows(sheets), "stated", figure(col(TOTAL_LABEL))
        )
        .filter(col("stated").isNotNull())
        .transform(with_pinned_column, "computed", row_sum)
        .select(
            "sheet_id",
            "row_no",
            lit(TOTAL_LABEL).alias("column_name"),
            "stated",
            "computed",
        )
    )


def _build_year_total_checks(sheets: DataFrame) -> DataFrame:
    def sum_year_cells(index: int) -> Column:
        addend = col("addends")[index]
        return when(count(addend) == count("*"), F.sum(addend))

    years = list(map(int, find_year_headers(sheets)))
    year_sums = array(*map(sum_year_cells, range(len(years))))
    sums_by_year = map_from_arrays(literal_array(years, "int"), year_sums)
    computed_totals = (
        deduplicate_rows(filter_month_rows(sheets))
        .select("sheet_id", map_year_cells(sheets, _cell_contribution).alias("addends"))
        .groupBy("sheet_id")
        .agg(sums_by_year.alias("sums"))
    )
    total_rows = sheets.filter(is_total_label(col("month_name")))
    total_cells = unpivot_years(total_rows, "sheet_id", "row_no")
    has_no_months = col("sums").isNull()
    computed = when(has_no_months, zero()).otherwise(
        try_element_at("sums", col("year"))
    )
    stated_totals = with_pinned_column(total_cells, "stated", figure(col("cell")))
    return join_lookup(stated_totals, computed_totals, ["sheet_id"], "left").select(
        "sheet_id",
        "row_no",
        concat(lit("y"), "year").alias("column_name"),
        "stated",
        computed.alias("computed"),
    )


def _cell_contribution(cell: Column) -> Column:
    """Return a month cell's contribution to its totals, or null if withheld or unparseable."""
    return when(~is_withheld(cell), tolerant_number(cell))
