from datetime import UTC, datetime, timedelta

import pytest

from tabflow.operators import calls, counters
from tabflow.plans.monitoring import scraped
from tests.support import assert_same_rows, collect_sorted_rows

NAN = float("nan")
SAMPLES_SCHEMA = f"scraped_at timestamp, reading double, {', '.join(f'{name} string' for name in counters.SERIES_KEY)}"


def at(second):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=second)


@pytest.fixture
def samples(table):
    def build_samples(*series):
        rows = [
            {
                "instance": "i",
                "metric": "m",
                **labels,
                "scraped_at": at(second),
                "reading": reading,
            }
            for labels, readings in series
            for second, reading in readings
        ]
        return table(SAMPLES_SCHEMA, rows)

    return build_samples


@pytest.fixture
def timed_calls(table):
    return lambda spans: table(
        "started_at timestamp, latency_s double",
        [(at(start), latency) for start, latency in spans],
    )


def test_counter_increases_handle_scrape_gaps_and_resets(samples):
    readings = [
        (0, 10),
        (5, 15),
        (5, 14),
        (10, NAN),
        (15, 3),
        (59, 7),
        (60, 7),
        (600, 2),
    ]
    increases_df = counters.compute_counter_increases(
        samples(({}, readings), ({"status": "lone"}, [(0, 5)]))
    )
    assert_same_rows(
        collect_sorted_rows(increases_df, "window_start", "increase"),
        [(at(0), 12), (at(60), 0), (at(600), 2)],
    )


def test_increase_is_counted_in_every_overlapping_sliding_window(samples):
    samples_df = samples(
        ({}, [(0, 0), (30, 60), (60, 180)]), ({"instance": "j"}, [(60, 5), (70, 5)])
    )
    rates_df = counters.compute_sliding_rates(
        samples_df, {"m": [1, 2]}, ["instance"]
    ).drop("metric")
    active_windows = [
        (0, 60, 60),
        (60, 60, 120),
        (-60, 120, 60),
        (0, 120, 180),
        (60, 120, 120),
    ]
    idle_rows = [
        (at(start), duration, "j", 0, 0)
        for start, duration in [(60, 60), (0, 120), (60, 120)]
    ]
    assert_same_rows(
        rates_df.collect(),
        [
            (at(start), duration, "i", n, n / duration)
            for start, duration, n in active_windows
        ]
        + idle_rows,
    )


def test_service_panels_and_mean_latency_for_single_minute(samples):
    increases = [
        ({"metric": scraped.REQUESTS_METRIC}, 120),
        ({"metric": scraped.PREDICTIONS_METRIC, "status": "success"}, 45),
        ({"metric": scraped.PREDICTIONS_METRIC, "status": "failed"}, 15),
        ({"metric": scraped.ERRORS_METRIC}, 6),
        ({"metric": "latency_sum"}, 3),
        ({"metric": "latency_count"}, 12),
    ]
    samples_df = samples(
        *((labels, [(0, 7), (30, 7 + increase)]) for labels, increase in increases)
    )
    assert_same_rows(
        scraped.compute_service_panels(samples_df).collect(),
        [(at(0), 2, 1, 0.1, 75, 25, 5)],
    )
    means_df = counters.compute_sliding_means(samples_df, "latency", [], minutes=2)
    assert_same_rows(means_df.collect(), [(at(-60), 12, 0.25), (at(0), 12, 0.25)])


def test_instant_totals_use_latest_sample_within_five_minute_lookback(samples):
    totals_df = counters.compute_instant_totals(
        samples(({}, [(0, 1), (1, 9), (60, 2), (61, 3)]), ({"status": "s"}, [(0, 5)])),
        {"m": ["status"]},
    )
    unlabeled_rows = [
        (at(60 * minute), "", total)
        for minute, total in enumerate([1, 2, 3, 3, 3, 3, 3])
    ]
    assert_same_rows(
        collect_sorted_rows(totals_df, "evaluated_at", "label", "total"),
        unlabeled_rows + [(at(60 * m), "s", 5) for m in range(5)],
    )


@pytest.mark.parametrize(
    "buckets, expected",
    [
        ({"0.1": 2, "0.5": 8, "+Inf": 10, "-1": 5, "junk": 99}, [(10, 0.3, 0.5, 0.5)]),
        ({"1": 6, "1.0": 4, "2": 3, "+Inf": 9}, [(10, 0.5, 0.95, 0.99)]),
        ({"+Inf": 4}, [(4, None, None, None)]),
        ({"1": 4}, []),
    ],
)
def test_quantiles_from_scraped_buckets(samples, buckets, expected):
    samples_df = samples(
        *(({"le": bound}, [(0, 0), (5, count)]) for bound, count in buckets.items())
    )
    assert_same_rows(
        counters.compute_bucket_quantiles(samples_df, [])
        .drop("window_start")
        .collect(),
        expected,
    )


def test_latency_bucket_upper_bound_is_inclusive(timed_calls):
    calls_df = timed_calls(
        (0, latency)
        for latency in [0, 0.1, *[0.5] * 6, 20, 20, None, NAN, -1, float("inf")]
    )
    histogram_df = calls.compute_latency_histogram(calls_df, [], [0.1, 0.5])
    assert collect_sorted_rows(histogram_df, "le", "bucket_calls") == [
        ("+Inf", 10),
        ("0.1", 2),
        ("0.5", 8),
    ]
    quantiles_df = calls.histogram_quantiles([], bounds=[0.1, 0.5]).of(calls_df)
    assert_same_rows(quantiles_df.collect(), [(at(0), 10, 0.3, 0.5, 0.5)])


def test_approx_percentiles_are_within_rank_error(timed_calls):
    stats = calls.compute_approx_percentiles(
        timed_calls((n % 3600, n * 7919 % 20_000) for n in range(20_000)), []
    ).first()
    assert (stats.timed_calls, stats.max_latency) == (20_000, 19_999)
    assert [stats.p50, stats.p95, stats.p99] == pytest.approx(
        [10_000, 19_000, 19_800], abs=20
    )


def test_in_flight_interval_excludes_end_time(timed_calls, scattered):
    calls_df = timed_calls([(0, 10), (0, 10), (5, 0), (6, 1.5), (0, 3601), (0, NAN)])
    expected_timeline = [
        (at(0), 2, 0, 2),
        (at(5), 1, 1, 2),
        (at(6), 1, 0, 3),
        (at(7.5), 0, 1, 2),
        (at(10), 0, 2, 0),
    ]
    assert_same_rows(
        calls.compute_in_flight_timeline(calls_df).collect(), expected_timeline
    )
    assert_same_rows(
        calls.in_flight_gauge([]).of(calls_df).collect(), [(at(0), 2), (at(5), 2)]
    )


def test_outcome_percentage_thresholds_are_inclusive(table):
    first_minute_rows = (
        [(at(0), "success", None)] * 7
        + [(at(0), "failed", "boom")] * 3
        + [(at(59), None, None)] * 50
    )
    calls_df = table(
        "started_at timestamp, outcome string, error_type string",
        [*first_minute_rows, (at(60), None, None)],
    )
    assert_same_rows(
        calls.outcome_percentages().of(calls_df).collect(),
        [
            (at(0), 60, 10, 3, 70, 30, 5, "yellow", "red", "red"),
            (at(60), 1, 0, 0, 0, 0, 0, "red", "green", "green"),
        ],
    )


def test_error_series_summary_statistics(table):
    errors_by_minute = [[None, "boom"], ["boom"], [None, None, None]]
    rows = [
        (at(60 * minute), "i", error)
        for minute, errors in enumerate(errors_by_minute)
        for error in errors
    ]
    summary_df = calls.summarize_error_series(
        table("started_at timestamp, host string, error_type string", rows), ["host"]
    )
    assert_same_rows(summary_df.collect(), [("i", 3, 0, 100, 50, 95, 99, "green")])
