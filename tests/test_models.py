"""Tests for statistical fits against brute force and trained models against held-out data."""

import math
import random
from operator import attrgetter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    explode,
    lit,
    spark_partition_id,
    when,
)

from quaybook.functions.numbers import NUMBER_TYPE
from quaybook.models import (
    breaks,
    column_roles,
    crosstab_fits,
    forecast,
    gaps,
    prices,
    segments,
)
from quaybook.operators.ledger import bind_ledger, sales_lines
from quaybook.sources.tables import bind_sheets, read_ledger, read_sheets, read_table
from quaybook.vocabulary import LEDGER_ALIASES, MONTH_NAMES
from tests.support import plain
from tests.support.build import (
    YEARS,
    create_data_dir,
    make_delivery,
    make_input_df,
    line,
    read_rows,
    make_sheet_row,
    make_zip,
)
from tests.support.compare import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def large_dir(samples):
    """Return the path of a sample dataset large enough for model training."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def large_ledger(large_dir):
    return read_rows(large_dir, "landing_lines")


@pytest.fixture(scope="module")
def large_sales(large_ledger):
    return plain.get_sales_lines(large_ledger)


def make_ledger(spark, rows):
    return bind_ledger(make_input_df(spark, "landing_lines", rows))


def test_median_polish_matches_brute_force(spark, data_dir):
    histories = plain.figures(read_rows(data_dir, "crosstab_rows"))
    latest = {
        key: float(history[-1][-1])
        for key, history in histories.items()
        if history[-1][-1] > 0
    }
    residuals = {key: math.log(value) for key, value in latest.items()}
    for axis in (2, 3) * 10:
        for keys in plain.groups(residuals, lambda key: (*key[:2], key[axis])).values():
            group_median = median(residuals[key] for key in keys)
            residuals |= {key: residuals[key] - group_median for key in keys}
    ratios = {key: math.exp(value) for key, value in residuals.items()}
    expected = [
        (*key, latest[key], latest[key] / ratio, ratio) for key, ratio in ratios.items()
    ]
    assert_same_rows(crosstab_fits.crosstab_median_polish(spark, data_dir), expected)


def reference_raking(rows):
    month_rows = [row for row in rows if plain.parse_month(row["month_name"])]
    total_rows = [
        row for row in rows if (row["month_name"] or "").strip().lower() == "totalt"
    ]
    cells = {
        (row["row_no"], year, plain.parse_month(row["month_name"])): row[f"y{year}"]
        for row in month_rows
        for year in YEARS
    }
    marginal_totals = [(row["totalt"], 0, row["row_no"]) for row in month_rows]
    marginal_totals += [
        (row[f"y{year}"], 1, year) for row in total_rows[:1] for year in YEARS
    ]
    estimates = {key: 1.0 for key, cell in cells.items() if (cell or "").strip() == "."}
    margins = []
    for total, axis, axis_value in marginal_totals:
        keys = [key for key in cells if key[axis] == axis_value]
        reported_sum = sum(plain.figure(cells[key]) or 0 for key in keys)
        if plain.figure(total) is not None and plain.figure(total) > reported_sum:
            margins.append(
                (float(plain.figure(total) - reported_sum), estimates.keys() & keys)
            )
    for remainder, keys in margins * 20:
        estimated_sum = sum(estimates[key] for key in keys)
        estimates |= {key: estimates[key] * remainder / estimated_sum for key in keys}
    constrained_keys = {key for _, keys in margins for key in keys}
    return [
        (*key, value if key in constrained_keys else None)
        for key, value in estimates.items()
    ]


def test_withheld_estimates_match_per_cell_raking(spark, data_dir):
    unique_rows = {
        (row["sheet_id"], row["row_no"]): row
        for row in read_rows(data_dir, "crosstab_rows")
    }
    sheets = plain.groups(
        (unique_rows[key] for key in sorted(unique_rows)), lambda row: row["sheet_id"]
    )
    expected = [
        (sheet_id, *cell)
        for sheet_id, rows in sheets.items()
        for cell in reference_raking(rows)
    ]
    assert_same_rows(crosstab_fits.withheld_cell_estimates(spark, data_dir), expected)


def test_value_model_outperforms_species_median_baseline(
    spark, large_dir, large_ledger
):
    sales = [
        sale
        for sale in plain.get_sales_lines(large_ledger, current=True)
        if sale.weight > 0
    ]
    train_set = [sale for sale in sales if sale.value > 0 and sale.year < 2025]
    test_set = [sale for sale in sales if sale.value > 0 and sale.year >= 2025]
    unlabeled = [sale for sale in sales if plain.present(sale.forstehandsverdi) is None]
    get_key = attrgetter("document_id", "line_no")
    predictions = {
        row[:2]: row[2:]
        for row in collect_tuples(prices.missing_value_model(spark, large_dir))
    }
    subsets = {"test": test_set, "missing": unlabeled}
    assert {key: row[:2] for key, row in predictions.items()} == {
        get_key(sale): (name, float(sale.weight))
        for name, subset in subsets.items()
        for sale in subset
    }
    assert all(0 < row[2] < math.inf for row in predictions.values())

    by_species = plain.groups(train_set, attrgetter("species_code")) | {None: train_set}
    median_prices = {
        code: median(s.value / s.weight for s in group)
        for code, group in by_species.items()
    }
    baseline_ratios = [
        s.weight * median_prices.get(s.species_code, median_prices[None]) / s.value
        for s in test_set
    ]
    model_ratios = [
        predictions[get_key(sale)][2] / float(sale.value) for sale in test_set
    ]
    assert median(abs(r - 1) for r in model_ratios) <= 0.9 * float(
        median(abs(r - 1) for r in baseline_ratios)
    )


def test_predictions_ignore_held_out_values_and_decimal_shift_errors(spark):
    def predict(held_out_value):
        rows = [line(i, forstehandsverdi=str(10 + i % 2)) for i in range(20)]
        rows.append(line(20, forstehandsverdi="10000"))
        rows.append(
            line(21, forstehandsverdi=held_out_value, landingsdato="2025-01-01")
        )
        rows.append(
            line(
                22, forstehandsverdi=None, landingsdato="9999-01-01", species_code="new"
            )
        )
        predictions_df = prices.estimate_values(make_ledger(spark, rows))
        return dict(
            collect_tuples(predictions_df.select("document_id", "predicted_value"))
        )

    baseline = predict("10")
    assert baseline == pytest.approx({21: 10.5, 22: 10.5}, rel=0.1)
    assert predict("999999") == pytest.approx(baseline)


def test_predicted_value_is_null_without_training_data(spark):
    predictions_df = prices.estimate_values(
        make_ledger(spark, [line(1, forstehandsverdi="NA")])
    )
    assert collect_tuples(predictions_df) == [(1, 1, "missing", 1.0, None)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir, large_sales):
    monthly_sales = plain.groups(
        large_sales, attrgetter("species_code", "year", "month")
    )
    species = {
        code
        for code, year, _ in monthly_sales
        if code is not None and 2018 <= year <= 2024
    }

    def sum_weight(*key):
        return float(sum(sale.weight for sale in monthly_sales.get(key, [])))

    forecast_df = forecast.species_monthly_forecast(spark, large_dir)
    expected = [
        (
            code,
            2025,
            month,
            sum_weight(code, 2025, month),
            sum_weight(code, 2024, month),
        )
        for code in species
        for month in range(1, 13)
    ]
    assert_same_rows(forecast_df.drop("forecast_weight"), expected)
    actual, last_year, predicted = np.array(
        [row[3:] for row in collect_tuples(forecast_df)]
    ).T
    assert (predicted >= 0).all()
    assert abs(predicted - actual).sum() < 0.9 * abs(last_year - actual).sum()


def test_forecast_ignores_target_year_data_and_is_non_negative(spark):
    def run_forecast(*extra_rows):
        rows = [
            line(1, rundvekt="12"),
            line(2, rundvekt="-5", species_code="eel"),
            *extra_rows,
        ]
        forecast_df = forecast.forecast_species(
            sales_lines(make_ledger(spark, rows)), 2024, 2024
        )
        return sorted(
            collect_tuples(
                forecast_df.select("species_code", "month", "forecast_weight")
            )
        )

    assert run_forecast() == run_forecast(
        line(3, rundvekt="999", landingsdato="2025-01-01")
    )
    nonzero_weights = {row[:2]: row[2] for row in run_forecast() if row[2]}
    assert nonzero_weights.keys() == {("cod", 12), ("cod", 1), ("cod", 2)}
    assert (
        0
        < nonzero_weights["cod", 12]
        == nonzero_weights["cod", 2]
        < nonzero_weights["cod", 1]
        < 12
    )


def test_forecast_captures_trend_and_sharp_seasonality_with_large_samples(spark):
    seasonal_factors = [1, 1, 2, 12, 2, 1, 1, 1, 1, 4, 4, 1]
    counts = [
        (code, year, month, int(1000 * factor * growth ** (year - 2018)))
        for code, growth in (("rising", 1.08), ("falling", 0.95))
        for year in YEARS
        for month, factor in enumerate(seasonal_factors, 1)
    ]
    monthly_df = spark.createDataFrame(
        counts, "species_code string, year int, month int, lines int"
    )
    lines_df = monthly_df.withColumn(
        "weight", explode(array_repeat(lit(1).cast(NUMBER_TYPE), "lines"))
    )
    forecast_rows = collect_tuples(forecast.forecast_species(lines_df, 2018, 2024))
    actual, last_year, predicted = np.array([row[3:] for row in forecast_rows]).T
    assert abs(predicted - actual).sum() < 0.2 * abs(last_year - actual).sum()


def test_vessel_clusters_are_compact_and_converged(spark, large_dir, large_sales):
    weights_by_vessel = {}
    for sale in large_sales:
        if sale.vessel_id is not None and sale.weight > 0:
            weights_by_vessel.setdefault(sale.vessel_id, [0] * 12)[
                sale.month - 1
            ] += sale.weight
    vessel_ids, totals, peak_months, cluster_labels, distances = map(
        np.array,
        zip(*collect_tuples(segments.vessel_season_segments(spark, large_dir))),
    )
    assert sorted(vessel_ids) == sorted(weights_by_vessel)
    weights = np.array(
        [weights_by_vessel[vessel_id] for vessel_id in vessel_ids], float
    )
    assert totals == pytest.approx(weights.sum(1))
    assert (peak_months == weights.argmax(1) + 1).all()

    def compute_centroid_distances(labels):
        shares = weights / totals[:, None]
        centroids = np.array([shares[labels == label].mean(0) for label in range(6)])
        distance_matrix = np.linalg.norm(shares[:, None] - centroids, axis=2)
        return distance_matrix[np.arange(len(labels)), labels], distance_matrix.min(1)

    assigned_distances, nearest_distances = compute_centroid_distances(cluster_labels)
    assert distances == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() <= (
        compute_centroid_distances((peak_months - 1) // 2)[0] ** 2
    ).sum()
    assert (assigned_distances > nearest_distances).mean() <= 0.05


def test_segmentation_handles_fewer_profiles_than_segments(spark):
    rows = [
        line(1),
        line(2, vessel_id=2, rundvekt="5"),
        line(3, vessel_id=3, landingsdato="1.7.2024"),
    ]
    segments_df = segments.segment_vessels(sales_lines(make_ledger(spark, rows)))
    assert_same_rows(
        segments_df, [(1, 1.0, 1, 0, 0.0), (2, 5.0, 1, 0, 0.0), (3, 1.0, 7, 3, 0.0)]
    )


def test_column_roles_are_predicted_regardless_of_headers_or_column_order(
    spark, large_dir
):
    archives = [plain.Archive(row) for row in read_rows(large_dir, "extract_archives")]
    usable = [archive for archive in archives if archive.year and archive.table.records]
    held_out = [
        archive for archive in usable if not archive.fault and archive.year >= 2025
    ]
    unbound = [archive for archive in usable if archive.fault == "missing_column"]

    # Build a synthetic copy of one archive with placeholder headers and reversed columns.
    table = max(held_out, key=lambda archive: len(archive.sales)).table
    num_columns = len(table.header)
    reversed_records = [
        ";".join(plain.split_outside_quotes(text, ";")[::-1])
        for text in table.lines[1:]
    ]
    content = make_zip(
        {"a.csv": "\n".join([";".join("x" * num_columns), *reversed_records])}
    )
    synthetic_df = make_input_df(
        spark,
        "extract_archives",
        [make_delivery(1, "fangstdata_2020.csv.zip", content)],
    )
    archives_df = read_table(spark, large_dir, "extract_archives").union(synthetic_df)
    predictions = column_roles.predict_roles(archives_df).collect()

    columns = {
        (row.archive_id, row.column_no, row.subset)
        for row in predictions
        if row.archive_id != 1
    }
    assert columns == {
        (archive.id, i + 1, subset)
        for subset, subset_archives in (("test", held_out), ("unbound", unbound))
        for archive in subset_archives
        for i in range(len(archive.table.header))
    }
    test_rows_by_role = plain.groups(
        (row for row in predictions if row.subset == "test"), attrgetter("known_role")
    )
    for role in column_roles.ROLES:
        assert (
            np.mean([row.predicted_role == role for row in test_rows_by_role[role]])
            >= 0.9
        )
    assignments = [row for row in predictions if row.predicted_role != "other"]
    assert len({(row.archive_id, row.predicted_role) for row in assignments}) == len(
        assignments
    )
    assert {
        row.predicted_role: row.column_no for row in assignments if row.archive_id == 1
    } == {
        role: num_columns - table.header.index(matched_aliases[0])
        for role, aliases in LEDGER_ALIASES._asdict().items()
        if (matched_aliases := [alias for alias in aliases if alias in table.header])
    }


def test_column_roles_are_predicted_in_session_with_observed_metrics(spark, samples):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    predictions = column_roles.column_role_model(
        session, str(samples / "sf0.01")
    ).collect()
    assert {row.predicted_role for row in predictions} == set(column_roles.ROLES)


def test_injected_breaks_are_detected_and_classified(spark):
    rng = random.Random(4)

    def generate_series(
        receiver_id,
        source,
        weight_factor=1.0,
        count_factor=1,
        affected_months=range(40, 96),
    ):
        for month_idx in range(96):
            base_weight = math.exp(
                2 * math.sin(month_idx * math.pi / 6)
                + 0.005 * month_idx
                + rng.gauss(0, 0.15)
            )
            scale, count = (
                (weight_factor, 3 * count_factor)
                if month_idx in affected_months
                else (1, 3)
            )
            yield source, receiver_id, 2018 + month_idx // 12, month_idx % 12 + 1, base_weight * scale, count

    rows = [
        *generate_series(1, "crosstab", 1000),
        *generate_series(1, "ledger"),
        *generate_series(2, "ledger", 5, count_factor=5),
        *generate_series(3, "crosstab", 0.2),
        *generate_series(4, "crosstab", 6),
        *generate_series(4, "ledger", 6),
        *generate_series(5, "ledger", 1000, affected_months=range(40, 42)),
        *generate_series(6, "ledger", 1000, affected_months=range(24, 60)),
        *(
            row
            for receiver_id in range(10, 60)
            for row in generate_series(receiver_id, "ledger")
        ),
    ]
    schema = "source string, receiver_id bigint, year int, month int, weight double, parts bigint"
    breaks_df = breaks.find_breaks(spark.createDataFrame(rows, schema))
    stable_series = [
        (1, "ledger"),
        (5, "ledger"),
        *((receiver_id, "ledger") for receiver_id in range(10, 60)),
    ]
    assert_same_rows(
        breaks_df.filter("NOT is_break").select("receiver_id", "source"), stable_series
    )
    assert_same_rows(
        breaks_df.filter("is_break").select(
            "receiver_id", "source", "year", "month", "likely_cause"
        ),
        [
            (1, "crosstab", 2021, 5, "unit"),
            (2, "ledger", 2021, 5, "coverage"),
            (3, "crosstab", 2021, 5, "practice"),
            (4, "crosstab", 2021, 5, "activity"),
            (4, "ledger", 2021, 5, "activity"),
            (6, "ledger", 2020, 1, "unit"),
            (6, "ledger", 2023, 1, "unit"),
        ],
    )


def test_series_partitions_are_sized_by_month_count_not_bytes(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    monthly_df = spark.range(25_000 * 96).selectExpr(
        "id div 96 AS receiver_id",
        "'ledger' AS source",
        "int(2018 + id % 96 div 12) AS year",
        "int(id % 12 + 1) AS month",
        "1D AS weight",
        "1D AS parts",
    )
    sparse_df = monthly_df.filter("year * 100 + month IN (201801, 202512)")
    for result_df in (
        breaks._compute_year_on_year_shifts(monthly_df),
        gaps._build_month_spine(sparse_df),
    ):
        partition_sizes = [
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 25_000 * 96 and max(partition_sizes) < 250_000


def test_detects_unit_change_to_kilograms_in_sample_ledger(
    spark, large_dir, large_sales
):
    by_receiver = plain.groups(large_sales, attrgetter("receiver_id"))
    changed_ids = sorted(
        filter(None, by_receiver),
        key=lambda receiver_id: -len(by_receiver[receiver_id]),
    )[:50]
    series_df = breaks.build_receiver_series(
        read_ledger(spark, large_dir), read_sheets(spark, large_dir)
    )
    is_changed = series_df.receiver_id.isin(changed_ids) & (
        series_df.source == "ledger"
    )
    unit_factor = when(is_changed & (series_df.year > 2021), 1000).otherwise(1)
    breaks_df = breaks.find_breaks(
        series_df.withColumn("weight", series_df.weight * unit_factor)
    )
    rows = breaks_df.filter("is_break").collect()
    level_shifts = [
        (row.receiver_id, row.source, row.year, row.month) for row in rows if row.factor
    ]
    # Crosstab series start and stop within the sample, but no receiver stops reporting ledger data.
    assert sum(row.factor is None and row.source == "ledger" for row in rows) <= 2
    true_positives = set(level_shifts) & {
        (receiver_id, "ledger", 2022, 1) for receiver_id in changed_ids
    }
    assert len(true_positives) >= 40
    assert len(level_shifts) <= 55


def test_crosstab_to_ledger_ratio_detects_break_in_noisy_series(spark):
    rng = random.Random(6)
    ledger_weights = {
        (year, month): 4 ** rng.randint(1, 6)
        for year in YEARS
        for month in range(1, 13)
    }
    lines = [
        line(document_id, landingsdato=f"{year}-{month}-1", rundvekt=str(weight))
        for document_id, ((year, month), weight) in enumerate(ledger_weights.items())
    ]
    crosstab_weights = {
        key: str(weight * (3 if key >= (2022, 7) else 1))
        for key, weight in ledger_weights.items()
    }
    rows = [
        make_sheet_row(
            1,
            month,
            name,
            **{f"y{year}": crosstab_weights[year, month] for year in YEARS},
        )
        for month, name in enumerate(MONTH_NAMES, 1)
    ]
    sheets_df = bind_sheets(make_input_df(spark, "crosstab_rows", rows))
    breaks_df = breaks.find_breaks(
        breaks.build_receiver_series(make_ledger(spark, lines), sheets_df)
    )
    assert_same_rows(
        breaks_df.filter("is_break").select(
            "source", "year", "month", "factor", "likely_cause"
        ),
        [("crosstab_per_ledger", 2022, 7, 3.0, "practice")],
    )


def test_every_series_has_status_and_reporting_gaps_are_breaks(spark, tmp_path):
    reported_months = {
        1: range(96),
        2: range(60),
        3: [*range(30), *range(42, 96)],
        4: range(36, 96),
        5: [month_idx for month_idx in range(96) if month_idx % 12 < 8],
        6: [3, 50],
    }
    lines = [
        line(
            100 * receiver_id + month_idx,
            receiver_id=receiver_id,
            landingsdato=f"1.{month_idx % 12 + 1}.{year}",
        )
        for receiver_id, months in reported_months.items()
        for month_idx, year in (
            (month_idx, 2018 + month_idx // 12) for month_idx in months
        )
    ]
    data_dir = create_data_dir(
        tmp_path, landing_lines=[*lines, line(1, receiver_id=7, dokumenttype="1")]
    )
    breaks_df = breaks.monthly_series_breaks(spark, data_dir)
    break_month = when(col("is_break"), concat_ws("-", "year", "month"))
    assert_same_rows(
        breaks_df.select("receiver_id", "status", "likely_cause", break_month),
        [
            (2, "break", "stopped", "2023-1"),
            (3, "break", "stopped", "2020-7"),
            (3, "break", "resumed", "2021-7"),
            (4, "break", "started", "2021-1"),
            *((receiver_id, "none", None, None) for receiver_id in (1, 5)),
            *((receiver_id, "too_short", None, None) for receiver_id in (6, 7)),
        ],
    )


def test_weighing_breaks_cover_all_receivers_without_false_positive_stops(
    spark, large_dir
):
    tickets = read_rows(large_dir, "weigh_tickets")
    by_receiver = plain.groups(tickets, lambda row: row["receiver_id"])
    results = breaks.weighing_series_breaks(spark, large_dir).collect()
    assert {row.receiver_id for row in results} == by_receiver.keys() - {None}
    assert {"unit", "stopped", "resumed", "started"} <= {
        row.likely_cause for row in results
    }
    for stop in (row for row in results if row.likely_cause == "stopped"):
        weights = [
            plain.strict(row["rundvekt"]) or 0
            for row in by_receiver[stop.receiver_id]
            if (weighed_on := row["weighed_on"])
            and (weighed_on.year, weighed_on.month) == (stop.year, stop.month)
        ]
        assert sum(weights) <= 0
