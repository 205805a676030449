"""Test skew-resistant joins, ranking, quantiles and range expansion against naive implementations."""

import random
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import functions as F

from loadsweep.frames import RANGE_CHUNK_SIZE, explode_range
from loadsweep.operators.as_of import join_as_of
from loadsweep.operators.distances import compute_distribution_distances
from loadsweep.operators.intervals import NUM_SLOTS, join_intervals
from loadsweep.operators.ordering import (
    with_nested_ranks,
    number_rows,
    with_previous_row,
    with_running_totals,
)
from loadsweep.operators.quantiles import compute_weighted_quantiles
from loadsweep.operators.subtotals import aggregate_grouping_sets
from tests.builders import at, make_df
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module", params=[1, 15])
def skewed(spark, request):
    """Return a skewed DataFrame in a session with either one or many shuffle partitions.

    Half of the rows have a null group key, and most of those tie on `x`.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(3000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 7) AS g",
        "IF(id % 10 = 0, hash(id), NULL) AS x",
        "id",
    )


def test_number_rows_matches_row_number_window(skewed):
    expected = skewed.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY g ORDER BY x, id)) AS n"
    )
    assert_same_rows(number_rows(skewed, ["g"], ["x", "id"], "n"), expected)


def test_number_rows_without_partition_keys(skewed):
    assert number_rows(skewed, [], ["id"], "n").filter("n = id + 1").count() == 3000


@pytest.mark.parametrize("group", [["g"], []])
def test_nested_ranks_match_dense_rank_window_per_level(skewed, group):
    df = skewed.selectExpr("*", "nullif(id % 3, 1) AS a", "id % 40 AS b")
    partition_by = ", ".join([*group, "0"])
    expected = df.selectExpr(
        "*",
        f"bigint(dense_rank() OVER (PARTITION BY {partition_by} ORDER BY a)) AS outer_no",
        "1L AS only_no",
        f"bigint(dense_rank() OVER (PARTITION BY {partition_by}, a ORDER BY b, x)) AS inner_no",
    )
    assert_same_rows(
        with_nested_ranks(
            df, group, {"outer_no": ["a"], "only_no": [], "inner_no": ["b", "x"]}
        ),
        expected,
    )


def test_with_previous_row_matches_lag_window(skewed):
    lagged_df = with_previous_row(skewed, ["g"], ["x", "id"], ["id"]).selectExpr(
        "id", "previous.id AS before"
    )
    assert_same_rows(
        lagged_df,
        skewed.selectExpr(
            "id", "lag(id) OVER (PARTITION BY g ORDER BY x, id) AS before"
        ),
    )


def test_running_totals_match_sum_window(skewed):
    df = skewed.selectExpr("*", "id % 5 - 2 AS step")
    expected = df.selectExpr(
        "*", "sum(step) OVER (PARTITION BY g ORDER BY x, id) AS step_so_far"
    )
    assert_same_rows(with_running_totals(df, ["g"], ["x", "id"], ["step"]), expected)


@pytest.mark.parametrize("group", [["g"], []])
def test_weighted_quantiles_match_brute_force(skewed, group):
    df = skewed.selectExpr(
        "g", "IF(id % 97 = 0, NULL, hash(id) % 400) AS v", "nullif(id % 9 - 2, 3) AS w"
    )
    probabilities = {f"q{n}": q for n, q in enumerate([0, 0.001, 0.07, 0.5, 0.999, 1])}
    expanded_values = {}
    for row in df.filter("v IS NOT NULL AND w > 0").collect():
        expanded_values.setdefault(tuple(row[key] for key in group), []).extend(
            [row.v] * row.w
        )

    def reference_quantiles(values):
        return (
            sorted(values)[max(0, ceil(Fraction(str(q)) * len(values)) - 1)]
            for q in probabilities.values()
        )

    expected = {
        (*key, len(values), *reference_quantiles(values))
        for key, values in expanded_values.items()
    }
    assert (
        set(
            collect_tuples(
                compute_weighted_quantiles(df, group, "v", "w", probabilities), "*"
            )
        )
        == expected
    )


def test_quantile_ranks_are_exact_beyond_double_precision(spark):
    def compute_quantile(weights, probability):
        df = make_df(spark, "v string, w bigint", list(zip("abc", weights)))
        return collect_tuples(
            compute_weighted_quantiles(df, [], "v", "w", {"q": probability}), "q"
        )

    assert compute_quantile([7, 93], 0.07) == [("a",)]
    assert compute_quantile([2**63 - 2, 1, 2**63 - 1], 0.5) == [("b",)]
    assert compute_quantile([], 0.5) == []
    with pytest.raises(ValueError, match="share"):
        compute_quantile([1], 50)


@pytest.mark.parametrize("tolerance", [None, 0, 45])
def test_as_of_join_matches_brute_force(skewed, tolerance):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["cold", None]
    rows = [
        (n, rng.choice([*keys, "unknown"]), at(rng.randrange(-50, 2000)))
        for n in range(300)
    ] + [(-1, "hot", None)]
    samples = [
        (rng.choice(keys), n % 3, at(rng.randrange(0, 1500, 5)), rng.randrange(3))
        for n in range(500)
    ]

    def find_latest_sample(key, broker, ts):
        candidates = [
            ((ts - sample_ts).total_seconds(), v, sample_ts)
            for k, b, sample_ts, v in samples
            if key and (k, b) == (key, broker)
        ]
        return min(
            (
                c
                for c in candidates
                if 0 <= c[0] <= (1e9 if tolerance is None else tolerance)
            ),
            default=None,
        )

    expected = []
    for n, key, ts in rows:
        matches = [
            (n, broker, *match[1:])
            for broker in range(3)
            if ts and (match := find_latest_sample(key, broker, ts))
        ]
        expected += matches or [(n, None, None, None)]
    left = make_df(skewed.sparkSession, "n int, key string, ts timestamp", rows)
    duplicated_samples = [*samples, ("hot", 0, None, 0)] * 2
    right = make_df(
        skewed.sparkSession,
        "key string, broker int, ts timestamp, v int",
        duplicated_samples,
    )
    joined = join_as_of(left, right, "key", ["broker"], tolerance)
    assert collect_tuples(joined, "n", "broker", "v", "sample_ts") == sorted(
        expected, key=lambda row: row[:2]
    )
    with pytest.raises(ValueError, match="both sides"):
        join_as_of(right, right, "key")


@pytest.mark.parametrize(
    ("direction", "tolerance"), [("forward", None), ("nearest", None), ("nearest", 2)]
)
def test_forward_and_nearest_as_of_joins_have_microsecond_precision(
    skewed, direction, tolerance
):
    rng = random.Random(3)
    samples = [(rng.randrange(-60, 60), rng.randrange(3)) for _ in range(40)]

    def find_expected_match(ts):
        candidates = [
            (abs(sample_ts - ts), sample_ts, v)
            for sample_ts, v in samples
            if direction == "nearest" or sample_ts >= ts
        ]
        return min(
            (c for c in candidates if tolerance is None or c[0] <= tolerance),
            default=(None,) * 3,
        )[1:]

    key_ts_exprs = ["'hot' AS key", "timestamp_micros(id) AS ts"]
    left = skewed.sparkSession.range(-70, 70).selectExpr("id", *key_ts_exprs)
    right = make_df(skewed.sparkSession, "id bigint, v int", samples * 2).selectExpr(
        *key_ts_exprs, "v"
    )
    joined = join_as_of(
        left,
        right,
        "key",
        tolerance_seconds=tolerance and tolerance / 1e6,
        direction=direction,
    )
    actual = collect_tuples(joined.selectExpr("id", "unix_micros(sample_ts)", "v"), "*")
    assert actual == [(ts, *find_expected_match(ts)) for ts in range(-70, 70)]
    with pytest.raises(ValueError, match="unknown direction"):
        join_as_of(left, right, "key", direction="sideways")


def test_distribution_distances_match_brute_force(skewed):
    df = skewed.selectExpr(
        "g",
        "IF(id % 97 = 0, NULL, hash(id) % 150) AS v",
        "nullif(id % 9 - 2, 3) AS a",
        "IF(g = 3, 0, id % 11) AS b",
    )
    non_null_rows = df.filter("v IS NOT NULL").collect()
    expected = []

    def compute_cdf(g, weight_col):
        weights = [
            (row.v, row[weight_col])
            for row in non_null_rows
            if row.g == g and (row[weight_col] or 0) > 0
        ]
        total = sum(weight for _, weight in weights)
        return [
            sum(weight for v, weight in weights if v <= limit) / total
            for limit in range(-150, 150)
        ]

    for g in (None, 0, 1, 2, 4, 5, 6):
        diffs = [
            cdf_a - cdf_b
            for cdf_a, cdf_b in zip(compute_cdf(g, "a"), compute_cdf(g, "b"))
        ]
        abs_diffs = list(map(abs, diffs))
        expected.append(
            pytest.approx(
                (
                    g,
                    max(abs_diffs),
                    abs_diffs.index(max(abs_diffs)) - 150,
                    sum(abs_diffs),
                    sum(diffs),
                )
            )
        )
    assert (
        collect_tuples(compute_distribution_distances(df, ["g"], "v", "a", "b"), "*")
        == expected
    )


@pytest.mark.parametrize(
    ("how", "tolerance"), [("left", 45), ("inner", 45), ("left", None)]
)
def test_as_of_join_nested_output_matches_flat_output(spark, how, tolerance):
    rng = random.Random(4)
    keys = ["a", "b", None]
    wraparound_seconds = 4096 * 60

    def generate_timestamp():
        return at(rng.randrange(0, 900, 5) + rng.choice([0, wraparound_seconds]))

    rows = [
        (n, rng.choice([*keys, "unknown"]), generate_timestamp()) for n in range(200)
    ] + [(-1, "a", None), (-2, None, None)]
    samples = [
        (rng.choice(keys), n % 3, generate_timestamp(), rng.randrange(3))
        for n in range(150)
    ]
    left = make_df(spark, "n int, key string, ts timestamp", rows)
    right = make_df(spark, "key string, broker int, ts timestamp, v int", samples * 2)
    flat_df = join_as_of(left, right, "key", ["broker"], tolerance, how)
    nested_df = join_as_of(
        left, right, "key", ["broker"], tolerance, how, gather_as="taken"
    )
    assert collect_tuples(nested_df, "n") == collect_tuples(
        flat_df.select("n").distinct(), "n"
    )
    assert collect_tuples(
        nested_df.selectExpr("n", "key", "ts", "inline_outer(taken)"), "*"
    ) == collect_tuples(flat_df, "*")


def test_as_of_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(40_000, numPartitions=1).selectExpr(
        "'hot' AS key", "timestamp_seconds(id) AS ts"
    )
    joined = join_as_of(
        df, df.filter("unix_seconds(ts) % 30 = 0"), "key", tolerance_seconds=300
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 8_000


def test_grouping_sets_distinguish_subtotals_from_null_keys_in_one_scan(spark, capsys):
    df = make_df(
        spark, "a string, b int", [("x", 1), ("x", None), (None, None), (None, None)]
    )
    totals = aggregate_grouping_sets(
        df, [["a", "b"], ["b", "a"], ["b"], []], n="count(*)"
    )
    assert collect_tuples(totals, "*") == [
        ([], None, None, 4),
        (["a", "b"], None, None, 2),
        (["a", "b"], "x", None, 1),
        (["a", "b"], "x", 1, 1),
        (["b"], None, None, 3),
        (["b"], None, 1, 1),
    ]
    totals.explain()
    assert capsys.readouterr().out.count("Scan") == 1
    assert aggregate_grouping_sets(df.limit(0), [["a"], []], n="count(*)").isEmpty()


def test_join_intervals_matches_brute_force(spark):
    rng = random.Random(1)
    horizon = 3 * NUM_SLOTS
    points = [
        (n, rng.choice(["a", "b", None]), at(rng.randrange(horizon)))
        for n in range(400)
    ]
    spans = [
        (rng.randrange(horizon), rng.choice([-5, 0, 1, 60, NUM_SLOTS, 2 * NUM_SLOTS]))
        for _ in range(30)
    ]
    intervals = [
        (n, rng.choice(["a", None]), at(start), at(start + length))
        for n, (start, length) in enumerate(spans)
    ]
    points += [
        (1000 + 2 * n + side, key, bound)
        for n, key, *bounds in intervals
        for side, bound in enumerate(bounds)
    ]
    joined = join_intervals(
        make_df(spark, "point int, key string, ts timestamp", points),
        make_df(
            spark, "span int, key string, from_ts timestamp, to_ts timestamp", intervals
        ),
        "key",
        "from_ts",
        "to_ts",
        bucket_seconds=1,
    )
    assert collect_tuples(joined, "point", "span") == sorted(
        (point, span)
        for point, key, ts in points
        for span, interval_key, start, end in intervals
        if key and key == interval_key and start <= ts < end
    )


def test_explode_range_distributes_large_range_across_partitions(spark):
    range_size = 40 * RANGE_CHUNK_SIZE + 1
    exploded_df = explode_range(
        make_df(spark, "k int, n bigint", [(1, range_size), (2, 1), (3, 0), (4, None)]),
        "n",
        "i",
        ["k"],
    )
    totals = exploded_df.groupBy("k").agg(
        F.count_distinct("i").alias("n"), F.max("i").alias("last")
    )
    assert collect_tuples(totals, "k", "n", "last") == [
        (1, range_size, range_size - 1),
        (2, 1, 0),
    ]
    assert (
        max(
            row["count"]
            for row in exploded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < range_size / 3
    )
