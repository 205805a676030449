"""Tests that key sets too large to push down as an IN list still prune most of a table without losing matches."""

import pytest

from loadsweep.sources.pruning import (
    MAX_KEY_RANGES,
    MAX_LISTED_VALUES,
    build_key_filter,
)
from loadsweep.sources.stored import ROWS_PER_PAGE, AppendTable
from tests.builders import make_df
from tests.support import collect_tuples, collect_task_metrics


@pytest.mark.parametrize("key", ["id", "format_string('worker/%08d', id)"])
def test_outlier_keys_in_large_batch_do_not_trigger_full_scan(spark, tmp_path, key):
    total_count = 200_000
    recent_count = 2 * MAX_LISTED_VALUES
    df = spark.range(total_count).selectExpr(f"{key} AS key", "id")
    table = AppendTable(spark, str(tmp_path / "table"), ["key"])
    table.append("history", df)
    key_filter = build_key_filter(
        df.filter(f"id >= {total_count - recent_count} OR id IN (3, 90000)").select(
            "key"
        )
    )
    matched_rows = []
    metrics = collect_task_metrics(
        spark,
        tmp_path / "events",
        lambda: matched_rows.extend(collect_tuples(table.read(key_filter), "id")),
    )
    assert matched_rows == [
        (n,) for n in (3, 90_000, *range(total_count - recent_count, total_count))
    ]
    # rows_read also includes the scan of the DataFrame that supplies the lookup keys.
    assert metrics["rows_read"] - total_count <= recent_count + 4 * ROWS_PER_PAGE


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [None, 5, -(2**63), -1, 2**63 - 1, 0, 7]),
        ("bigint", [2**62 + n for n in range(9)]),
        ("int", [n**3 for n in range(6 * MAX_KEY_RANGES)]),
        ("string", ["", "a", "a'\\", "é", "\U0001f600", "￿", None, "z", "a\0"]),
        ("string", ["same" + "\0" * n for n in range(20)]),
    ],
)
def test_ranges_cover_every_key(spark, kind, values):
    df = make_df(spark, f"n int, key {kind}", list(enumerate(values)))
    key_filter = build_key_filter(df.filter("n % 2 = 0").select("key"), max_listed=2)
    assert collect_tuples(key_filter(df), "n") == [
        (n,) for n in range(0, len(values), 2)
    ]
