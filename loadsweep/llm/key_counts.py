"""Compute global counts of 64-bit keys across many senders and return the totals to each sender.

A sender range-partitions its sorted, distinct keys into shards and sends each shard one compressed *request* with the
keys and their local counts. The shard sums the counts and returns one *response* per request, with the totals in
request order. This shuffles less than the raw eight bytes per key and avoids a row per key.

With many shards, each request would hold only a key or two. A sender therefore addresses at most `fan_out` shards,
and levels of relays route to the rest. A relay merges a bounded number of requests and forwards them, which also
prevents skew from a hot key shared by every sender.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.llm.arrays import lengths_to_offsets, run_start_mask

REQUEST_SCHEMA = "sender bigint, shard bigint, gaps binary, counts binary"
# Across all responses, `occurrences` sums to the total count, and `kinds` to the number of keys with a non-zero count.
RESPONSE_SCHEMA = (
    "sender bigint, shard bigint, counts binary, occurrences bigint, kinds bigint"
)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes are grouped by significance, so unused high bytes take no space."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by `pack`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Build a sender's per-shard requests as `REQUEST_SCHEMA` rows. `keys` must not be empty."""
    shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    return pa.table(
        {
            "sender": np.full(len(starts), sender),
            "shard": shard_ids[starts],
            "gaps": [
                pack(np.ediff1d(chunk, to_begin=chunk[:1]))
                for chunk in np.split(keys, starts[1:])
            ],
            "counts": [pack(chunk) for chunk in np.split(counts, starts[1:])],
        }
    )


def unpack_counts(messages: pa.Table) -> np.ndarray:
    """Unpack and concatenate request or response counts. A sender's responses in shard order align with its keys."""
    return np.concatenate(
        [unpack(chunk) for chunk in messages["counts"].to_pylist()]
    ).view(np.int64)


class _MergedRequests:
    """The distinct `keys` of a group of requests, with their summed `counts`."""

    def __init__(self, questions: pa.Table) -> None:
        request_keys = [
            np.cumsum(unpack(deltas)) for deltas in questions["gaps"].to_pylist()
        ]
        self._addresses = questions.select(["sender", "shard"])
        self._ends = lengths_to_offsets(list(map(len, request_keys)))[1:-1]
        self.keys, self._which = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        self.counts = np.bincount(self._which, unpack_counts(questions)).astype(
            np.int64
        )

    def answer(
        self, totals: np.ndarray, occurrences: int, num_distinct_keys: int
    ) -> pa.Table:
        """Build one `RESPONSE_SCHEMA` row per request from the total count of each key."""
        is_first = np.arange(len(self._addresses)) == 0
        packed = [pack(chunk) for chunk in np.split(totals[self._which], self._ends)]
        columns = [
            *self._addresses.columns,
            packed,
            is_first * occurrences,
            is_first * num_distinct_keys,
        ]
        return pa.table(
            columns, names=["sender", "shard", "counts", "occurrences", "kinds"]
        )


def _count_shard(questions: pa.Table) -> pa.Table:
    merged = _MergedRequests(questions)
    return merged.answer(
        merged.counts, merged.counts.sum(), np.count_nonzero(merged.counts)
    )


def _relay_responses(questions: pa.Table, replies: pa.Table) -> pa.Table:
    sums = (replies[name].to_numpy().sum() for name in ("occurrences", "kinds"))
    return _MergedRequests(questions).answer(
        unpack_counts(replies.sort_by("shard")), *sums
    )


def compute_responses(
    questions: DataFrame, current_shards: int, target_shards: int, fan_out: int
) -> DataFrame:
    """Compute responses to requests partitioned into `current_shards` shards.

    Requests are relayed recursively until there are `target_shards`, the number needed to keep task size bounded.
    """
    if current_shards >= target_shards:
        return questions.groupBy("shard").applyInArrow(_count_shard, RESPONSE_SCHEMA)
    relays_per_shard = math.ceil(target_shards / current_shards)
    next_shards = min(current_shards * fan_out, target_shards)
    relay_id = F.col("shard") * relays_per_shard + F.pmod(
        F.xxhash64("sender"), F.lit(relays_per_shard)
    )
    relay_groups = questions.withColumn("relay", relay_id).groupBy("relay")

    def forward_requests(requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(requests)
        return build_requests(
            requests["relay"][0].as_py(), merged.keys, merged.counts, next_shards
        )

    responses = compute_responses(
        relay_groups.applyInArrow(forward_requests, REQUEST_SCHEMA),
        next_shards,
        target_shards,
        fan_out,
    )
    return relay_groups.cogroup(responses.groupBy("sender")).applyInArrow(
        _relay_responses, RESPONSE_SCHEMA
    )
