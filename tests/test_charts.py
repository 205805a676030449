"""Test chart tables using a small set of synthetic configurations."""

import math
import random

import pytest

from loadsweep.operators import charts
from tests.builders import make_df
from tests.support import collect_tuples

LAYOUT = charts.ChartLayout(
    ["num_groups"], ["acks"], ["brokers"], title_keys=["broker_version"], palette_size=2
)


@pytest.fixture(scope="module")
def configs(spark):
    schema = """num_groups int, producer_props string, brokers string, broker_version string,
        requested_mb_per_sec double, latency_ms_p99_mean double"""
    rows = [
        (10, "acks=1", "small", "3", 20.0, 7.0),
        (10, "acks=1", "small", "3", 20.0, 5.0),
        (10, "acks=1", "small", "3", 44.0, 9.0),
        (10, "acks=1", "large", "4", 76.0, 3.0),
        (10, "acks=1", None, "3", 42.0, 1.0),
        (10, "", "small", "3", 8.0, 2.0),
        (2, "acks=all", "small", "3", -1.0, 4.0),
    ]
    return make_df(spark, schema, rows)


def test_facets_are_zero_indexed_with_nulls_first_and_palette_cycles(configs):
    assert collect_tuples(charts.build_facets(configs, LAYOUT), "*") == [
        (2, "all", "small", 0, 0, 0, 2, 3),
        (10, None, "small", 1, 0, 0, 2, 3),
        (10, "1", None, 1, 1, 0, 2, 3),
        (10, "1", "large", 1, 1, 1, 2, 3),
        (10, "1", "small", 1, 1, 0, 2, 3),
    ]


def test_series_are_ordered_labelled_and_respect_exclusions(configs):
    exclusions = [
        {"brokers": None},
        {"brokers": "large", "acks": "1"},
        {"acks": None},
        {"num_groups": 2},
    ]
    series = charts.build_series(configs, LAYOUT, ["latency_ms_p99_mean"], exclusions)
    label = "brokers=small latency_ms_p99"
    assert collect_tuples(
        series, "point_no", "metric_value", "max_requested_mb", "label"
    ) == [
        (1, 5, 44, label),
        (2, 7, 44, label),
        (3, 9, 44, label),
    ]


def test_finds_duplicate_points(configs):
    duplicates = charts.find_duplicate_points(configs, LAYOUT)
    assert collect_tuples(
        duplicates, "requested_mb_per_sec", "configurations", "p99_low", "p99_high"
    ) == [(20, 2, 5, 7)]


def test_titles_flag_mixed_configurations(configs):
    assert collect_tuples(
        charts.build_titles(configs, LAYOUT).filter("num_groups = 10"), "title"
    ) == [
        ("broker_version=3\nnum_groups=10",),
        ("broker_version=mixed\nnum_groups=10\nacks=1",),
    ]


def test_nearest_tick_snaps_to_each_series_end(configs):
    ticks = charts.compute_axis_ticks(configs, LAYOUT)
    chart_ticks = ticks.filter("acks = '1'")
    assert [tick for (tick,) in collect_tuples(chart_ticks, "tick_mb")] == [
        0,
        10,
        20,
        30,
        42,
        44,
        50,
        60,
        70,
        76,
    ]
    assert collect_tuples(
        chart_ticks.filter("series_ending > 0"), "regular_mb", "tick_mb"
    ) == [(40, 42), (40, 44), (80, 76)]
    assert ticks.filter("num_groups = 2").isEmpty()


def brute_force_ticks(series_ends):
    """Find the smallest step size that covers the axis, then snap the nearest tick to each series end."""
    max_end = max(series_ends)
    step = next(
        s
        for power in range(-3, 6)
        for f in (1, 2, 2.5, 5)
        if (s := f * 10**power) * 8 >= max_end
    )
    regular_ticks = [n * step for n in range(math.ceil(max_end / step) + 1)]
    replaced_ticks = {
        min(regular_ticks, key=lambda tick: abs(tick - end)) for end in series_ends
    }
    return sorted({*regular_ticks} - replaced_ticks | {*series_ends})


def test_axis_ticks_match_brute_force(spark):
    rng = random.Random(4)
    ends_by_chart = {
        chart: [rng.choice([0.25, 1, 64]) * rng.randint(1, 99) for _ in range(3)]
        for chart in (None, *range(30))
    }
    rows = [
        (chart, "", str(series), float(load))
        for chart, series_ends in ends_by_chart.items()
        for series, end in enumerate(series_ends)
        for load in (-1, end / 2, end, end)
    ]
    schema = "num_groups int, producer_props string, brokers string, requested_mb_per_sec double"
    ticks = collect_tuples(
        charts.compute_axis_ticks(make_df(spark, schema, rows), LAYOUT),
        "num_groups",
        "tick_mb",
    )
    for chart, series_ends in ends_by_chart.items():
        assert [
            tick for chart_key, tick in ticks if chart_key == chart
        ] == pytest.approx(brute_force_ticks(series_ends))


def test_layout_rejects_missing_key_columns():
    with pytest.raises(ValueError, match="num_groups"):
        LAYOUT.check(["requested_mb_per_sec"])


def test_layout_rejects_key_used_in_multiple_roles():
    with pytest.raises(ValueError, match="only one"):
        charts.ChartLayout(row_keys=["acks"])
