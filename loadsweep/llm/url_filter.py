"""URL allow and block rules, applied with a sort-merge range join.

A rule such as `example.org/es/` is encoded as the key `org.example//es/`: reversed host labels, a slash, then the path.
The keys with that prefix form an interval, and any two rules' intervals are nested or disjoint. Each URL produces one
lookup key for its host and one for each parent domain. Rules and lookups are sorted together, and a sweep tracks the
open intervals on a stack. Neither side is broadcast, so the rules table can be as large as the URL table.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsweep.llm.joins import join_as_struct
from loadsweep.llm.tasks import sanitize_text
from loadsweep.session import materialize
from loadsweep.shipping import distribute_library

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in valid UTF-8, so appending it to a key gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_SAMPLES_PER_RANGE = 20
_BOUNDARY_BYTES = 256
_SWEEP_OUTPUT_SCHEMA = (
    "host string, path string, depth int, rule string, verdict string"
)


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return _lower_ascii(F.regexp_extract(sanitize_text(url), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, between the host and the next `?` or `#`; empty if absent."""
    return F.regexp_extract(sanitize_text(url), _HOST_PATH_PATTERN, 2)


def _reversed_host_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _lookup_key() -> Column:
    """Build a binary lookup key from the first `depth` reversed labels of `host`, followed by `path`."""
    return F.concat(
        F.array_join(F.slice(_reversed_host_labels(), 1, F.col("depth")), "."),
        F.lit("/"),
        "path",
    ).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate the rules, returning each with its `key` and host `depth`."""
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        F.raise_error(
            F.concat(F.lit("a rule's verdict must be allow or block, not "), "verdict")
        )
    )
    return (
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .select(
            _lower_ascii(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
            verdict.alias("verdict"),
        )
        .groupBy("host", "path")
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .withColumn("depth", F.size(_reversed_host_labels()))
        .select(
            _lookup_key().alias("key"),
            "depth",
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
    )


def _build_range_partitioner(lookups: DataFrame) -> Callable[[Column], Column]:
    """Return a UDF that maps keys to range partitions with roughly equal lookup counts, even within a single host."""
    spark = lookups.sparkSession
    sample_size = _SAMPLES_PER_RANGE * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    is_sampled = (
        F.pmod(F.xxhash64("key", "host"), F.lit(max(1, lookups.count()))) < sample_size
    )
    sample = (
        lookups.filter(is_sampled)
        .select(F.substring("key", 1, _BOUNDARY_BYTES))
        .limit(2 * sample_size)
        .collect()
    )
    boundaries = sorted(bytes(key) for (key,) in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    def assign_ranges(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    return F.arrow_udf(assign_ranges, "int")


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each lookup to the innermost interval containing its key, dropping unmatched lookups."""
    stack: list[tuple[bytes, str, str]] = []
    for batch in batches:
        row_indices, rules, verdicts = [], [], []
        for i, (key, rule, verdict) in enumerate(
            zip(*(batch[c].to_pylist() for c in ("key", "rule", "verdict")))
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict))
            elif stack:
                row_indices.append(i)
                rules.append(stack[-1][1])
                verdicts.append(stack[-1][2])
        matches = batch.select(["host", "path", "depth"]).take(
            pa.array(row_indices, pa.int64())
        )
        matches = matches.append_column("rule", pa.array(rules, pa.string()))
        yield matches.append_column("verdict", pa.array(verdicts, pa.string()))


def match_rules(
    parsed_urls: DataFrame, rules: DataFrame, num_salts: int = 8
) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each distinct `host` and `path` that has a match.

    Each rule is replicated to every key range that its interval overlaps. Millions of subdomains of one domain can
    share a key, so each range is also salted by host into `num_salts` buckets to reduce skew.
    """
    distribute_library(parsed_urls.sparkSession)
    intervals = materialize(_build_rule_intervals(rules))
    max_depth = intervals.select(F.max("depth")).first()[0] or 1
    lookups = (
        materialize(parsed_urls.select("host", "path").distinct())
        .withColumn(
            "depth",
            F.explode(
                F.sequence(
                    F.lit(1), F.least(F.size(_reversed_host_labels()), F.lit(max_depth))
                )
            ),
        )
        .withColumn("key", _lookup_key())
    )
    partitioner = _build_range_partitioner(lookups)
    key = F.col("key")
    lookups = lookups.withColumns(
        {"range": partitioner(key), "salt": F.pmod(F.hash("host"), F.lit(num_salts))}
    )
    overlapping_ranges = F.sequence(
        partitioner(key), partitioner(F.concat(key, F.lit(_UPPER_BOUND_SENTINEL)))
    )
    intervals = intervals.withColumn("range", F.explode(overlapping_ranges))
    intervals = intervals.withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
    matches = (
        lookups.unionByName(intervals, allowMissingColumns=True)
        .repartition("range", "salt")
        .sortWithinPartitions("key", F.col("rule").asc_nulls_last())
        .mapInArrow(_sweep_intervals, _SWEEP_OUTPUT_SCHEMA)
    )
    longest = F.max(F.struct(F.length("rule"), "depth", "rule", "verdict"))
    return matches.groupBy("host", "path").agg(
        longest["rule"].alias("rule"), longest["verdict"].alias("verdict")
    )


def classify_urls(
    rows: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` and `verdict`, using the `default` verdict if no rule matches.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties going to the deeper host. A rule listed with
    both verdicts blocks. Rules without a host or verdict are ignored, and a null path matches every path.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Long URLs are not truncated.
    Duplicate rows are preserved, and empty input gives empty output. The four output columns overwrite any existing
    columns of the same name.
    """
    parsed = rows.withColumns(
        {"host": extract_host(url_col), "path": extract_path(url_col)}
    )
    joined, match_col = join_as_struct(
        parsed,
        match_rules(parsed, rules),
        {"host": F.col("host"), "path": F.col("path")},
    )
    result_cols = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return joined.withColumns(result_cols).drop(match_col)
