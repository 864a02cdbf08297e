"""Landings by vessel and fleet, including duplicates and all versions of each ledger line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    when,
)

from quaybook.functions.dates import year_and_month
from quaybook.functions.numbers import ratio, zero
from quaybook.functions.text import clean_text
from quaybook.operators.groups import last_per_key, top_per_key
from quaybook.operators.ledger import sales_lines
from quaybook.operators.monthly import (
    PERIOD,
    line_totals,
    published_totals,
    summed_totals,
)
from quaybook.operators.ordered import join_as_of_day
from quaybook.operators.screening import aggregate_file_months, validate_file_months
from quaybook.sinks.files import write_parquet
from quaybook.sinks.scratch import create_scratch_folder, staged
from quaybook.sources.deliveries import Deliveries, get_latest_deliveries
from quaybook.sources.exports import parse_crosstab_files, filter_crosstab_files
from quaybook.sources.tables import read_ledger, read_table
from quaybook.vocabulary import DOMESTIC, FOREIGN

DOMESTIC_FLAG = "no"

# An HLL sketch with 2^14 buckets uses at most 16 KB and has a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def top_vessels(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` vessels by landed weight per species and year, with their shares."""
    keys = ["species_code", "year"]
    vessel_totals = staged(
        sales.dropna(subset=["species_code", "vessel_id"])
        .groupBy(*keys, "vessel_id")
        .agg(*line_totals())
    )
    top_ranked = top_per_key(
        vessel_totals, keys, [desc("weight"), "vessel_id"], top_n, "place"
    )
    species_totals = vessel_totals.groupBy(*keys).agg(F.sum("weight").alias("total"))
    share = when(col("total") > 0, ratio(col("weight"), col("total")))
    return (
        top_ranked.join(species_totals, keys)
        .select(*keys, "place", "vessel_id", *published_totals(), share.alias("share"))
        .drop("rows")
    )


def top_vessels_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and return the top ten vessels per species and year."""
    return top_vessels(sales_lines(read_ledger(spark, data_dir)))


def aggregate_fleet_months(
    sales: DataFrame,
    register: DataFrame,
    medium_min_m: float = 15,
    large_min_m: float = 28,
) -> DataFrame:
    """Aggregate monthly totals by vessel origin and length group as of the landing date."""
    flag = clean_text(col("flag"))
    length = col("length_m")
    origin = when(flag == DOMESTIC_FLAG, DOMESTIC.name).when(flag != "", FOREIGN.name)
    length_group = (
        when(length <= 0, None)
        .when(length < medium_min_m, "small")
        .when(length < large_min_m, "medium")
        .when(length < float("inf"), "large")
    )
    entries = register.filter(col("valid_from").isNotNull()).select(
        "vessel_id",
        "valid_from",
        "entry_id",
        origin.alias("origin"),
        length_group.alias("length_group"),
    )
    deduped_entries = last_per_key(entries, ["vessel_id", "valid_from"], ["entry_id"])
    daily_totals = sales.groupBy("vessel_id", to_date("landed_at").alias("day")).agg(
        *line_totals()
    )
    fleet_keys = ["origin", "length_group"]
    return (
        join_as_of_day(daily_totals, deduped_entries, "vessel_id", "day", "valid_from")
        .withColumns(year_and_month(col("day")))
        .fillna("unknown", fleet_keys)
        .groupBy(*PERIOD, *fleet_keys)
        .agg(*summed_totals())
        .select(*PERIOD, *fleet_keys, *published_totals())
    )


def fleet_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and compute monthly totals by fleet."""
    sales = sales_lines(read_ledger(spark, data_dir))
    return aggregate_fleet_months(sales, read_table(spark, data_dir, "vessel_register"))


def foreign_shares(files: Deliveries) -> DataFrame:
    """Compare monthly domestic and foreign weights from the latest crosstab files, if valid."""
    file_columns = ["file_id", "origin"]
    cells = parse_crosstab_files(
        get_latest_deliveries(filter_crosstab_files(files), "file_id")
    )
    file_totals = aggregate_file_months(
        cells.withColumn("value", zero()), file_columns, counts="is_kept"
    )
    weight = col("weight")
    domestic_weight, foreign_weight = (
        F.sum(when(col("origin") == origin.name, weight))
        for origin in (DOMESTIC, FOREIGN)
    )
    valid_totals = validate_file_months(file_totals, file_columns).rows
    return valid_totals.groupBy(*PERIOD).agg(
        domestic_weight.cast("double").alias("domestic_weight"),
        foreign_weight.cast("double").alias("foreign_weight"),
        F.sum(weight).cast("double").alias("total_weight"),
        ratio(foreign_weight, F.sum(weight)).alias("foreign_share"),
    )


def domestic_foreign_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute foreign vessels' share of each month's landed weight."""
    return foreign_shares(read_table(spark, data_dir, "export_files"))


def write_vessel_sketches(sales: DataFrame, output_dir: str) -> DataFrame:
    """Write a row count and a mergeable HLL sketch of vessel IDs per species and month."""
    sketches = (
        sales.dropna(subset=["species_code", "vessel_id"])
        .groupBy("species_code", *PERIOD)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("vessel_id", _SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )
    return write_parquet(sketches, f"{output_dir}/vessel_sketches")


def estimate_active_vessels(sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct vessels per species by month, year and overall."""
    level = get(lit(["month", "year", "all"]), grouping("year") + grouping("month"))
    keys = ["species_code", *PERIOD]
    return (
        sketches.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vessels"),
        )
        .select("level", *keys, "rows", "vessels")
    )


def approx_active_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly HLL sketches and use them to estimate distinct vessels per species."""
    sales = sales_lines(read_ledger(spark, data_dir))
    return estimate_active_vessels(
        write_vessel_sketches(sales, create_scratch_folder(spark))
    )
