"""Tests for standard analyses and other reports against hand-calculated thresholds, ties and rounding."""

from datetime import date

from docklake import schemas
from docklake.analytics.catalog import CATALOG
from docklake.analytics.occupancy import network_growth
from docklake.cleaning.feeds import LIVE
from docklake.operators.frames import create_local_frame
from docklake.quality.terminals import summarize_duplicate_readings
from docklake.sources.messages import extract_station_reports
from docklake.spatial.positions import station_changes
from docklake.status import filter_by_status
from tests.builders import (
    timestamp_at,
    event,
    live_row,
    messages,
    moved,
    observation,
    observations,
)
from tests.comparison import assert_same_rows


def assert_results(spark, rows, **expected):
    excluded_rows = [
        observation(-1, status=status) for status in ("CLOSED", "open", None)
    ]
    open_df = filter_by_status(observations(spark, rows + excluded_rows))
    for name, expected_rows in expected.items():
        assert_same_rows(CATALOG[name].run(open_df), expected_rows, ordered=True)


def make_stock_observations(station_id, bike_counts):
    return [observation(station_id, bikes=bikes) for bikes in bike_counts]


def test_empty_and_full_rates_require_over_100_observations_and_allow_one_bike_margin(
    spark,
):
    rows = [
        *make_stock_observations(1, [0] * 50 + [20] * 50),
        *make_stock_observations(2, [0, 1, 2, 18, 19, 20, 21] + [10] * 94),
        *make_stock_observations(3, [1] + [10] * 159),
    ]
    assert_results(
        spark,
        rows,
        # 1/160 is 0.625%, which rounds up.
        almost_empty_stations=[(2, 101, 2, 1.98), (3, 160, 1, 0.63)],
        frequently_full_stations=[(2, 101, 3, 2.97), (3, 160, 0, 0.0)],
    )


def test_rounded_mean_ties_are_broken_by_lowest_station_id(spark):
    """The means are 1/3, 67/200 = 0.335, 33/100 and 83/250 = 0.332."""
    ratios = {2: (1, 3), 4: (67, 200), 3: (33, 100), 1: (83, 250)}
    rows = [
        row
        for key, (ones, total) in ratios.items()
        for row in make_stock_observations(key, [1] * ones + [0] * (total - ones))
    ]
    assert_results(
        spark,
        rows,
        most_used_stations=[
            (4, 0.34, 1, 20),
            (1, 0.33, 1, 20),
            (2, 0.33, 1, 20),
            (3, 0.33, 1, 20),
        ],
        most_empty_stations=[
            (1, 0.33, 20),
            (2, 0.33, 20),
            (3, 0.33, 20),
            (4, 0.34, 20),
        ],
        available_bikes_by_station=[(4, 0.335), (2, 1 / 3), (1, 0.332), (3, 0.33)],
    )


def test_rankings_are_limited_to_top_10_or_20(spark):
    rows = [
        row
        for key in range(1, 23)
        for row in make_stock_observations(key, [1] * (102 if key == 22 else 101))
    ]
    assert_results(
        spark,
        rows,
        count_stations=[(22,)],
        top_stations=[(22, 102), *((key, 101) for key in range(1, 10))],
        most_used_stations=[(key, 1.0, 1, 20) for key in range(1, 21)],
        most_empty_stations=[(key, 1.0, 20) for key in range(1, 21)],
        almost_empty_stations=[(key, 101, 101, 100.0) for key in range(1, 21)],
    )


def test_calendar_reports_weight_stations_by_capacity(spark):
    rows = [
        observation(1, timestamp_at(), 10, capacity=10),
        observation(2, timestamp_at(), 0),
        observation(1, timestamp_at(-1), 5),
    ]
    assert_results(
        spark,
        [*rows, observation(1, timestamp_at(days=1, minutes=59), 1)],
        average_bike=[
            (timestamp_at(-1), 3, 5.0, 20.0),
            (timestamp_at(), 4, 5.0, 15.0),
            (timestamp_at(days=1, minutes=59), 4, 1.0, 20.0),
        ],
        monthly_averages=[(2024, 3, 5.0, 20.0), (2024, 4, 3.67, 16.67)],
        filling=[(2024, 3, 25.0), (2024, 4, 22.0)],
        daily_usage=[(0, 3.67, 16.67, 22.0), (23, 5.0, 20.0, 25.0)],
    )


def test_network_growth_counts_each_station_once_per_month_at_max_capacity(spark):
    rows = [
        observation(1, timestamp_at(-1)),
        observation(1),
        observation(1, timestamp_at(9), capacity=30),
        observation(2),
    ]
    expected = [(date(2024, 3, 1), 1, 20, 1, 0), (date(2024, 4, 1), 2, 50, 1, 2)]
    assert_same_rows(network_growth(observations(spark, rows)), expected)


def test_duplicate_summary_distinguishes_identical_and_conflicting_readings(spark):
    rows = [
        observation(1, timestamp_at(seconds), bikes)
        for seconds, bikes in [(0, 5), (1, 5), (1, 5), (2, 3), (2, 4), (2, 9)]
    ]
    assert_same_rows(
        summarize_duplicate_readings(observations(spark, [*rows, observation(2)])),
        [(1, 3, 2, 1, 6), (2, 1, 0, 0, 0)],
    )


def test_station_changes_use_latest_report_per_timestamp(spark):
    reports = [
        (0, "Old", 0),
        (60, "Old", 0),
        (120, "Typo", 0),
        (120, "New", 0),
        (180, "New", 250),
    ]
    messages_df = create_local_frame(
        spark,
        messages(event(1, t, name=name, **moved(m)) for t, name, m in reports),
        schemas.MESSAGES,
    )
    changes_df = station_changes(extract_station_reports(messages_df)).drop(
        "lat", "lon"
    )
    assert_same_rows(
        changes_df,
        [
            (1, timestamp_at(120), "Old", "New", 0),
            (1, timestamp_at(180), "New", "New", 250),
        ],
    )


def test_failure_counts_include_total_and_first_failures_per_rule(spark, stations):
    raw_df = create_local_frame(
        spark, [live_row(), live_row(bikes=21), live_row(bikes=4)], schemas.RAW_LIVE
    )
    failures_df = (
        LIVE.failure_counts(raw_df, stations).filter("failed > 0").drop("rule_no")
    )
    assert_same_rows(failures_df, [("counts", 1, 1), ("sum", 2, 1)])
