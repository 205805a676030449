"""Exact inner products of integer vectors using lookup tables (Method of Four Russians, Arlazarov et al., 1970).

Candidates are stored as bit planes, where each byte packs the same bit of eight components. For each group of eight
dimensions, an anchor has a lookup table of all 256 subset sums of its components. Indexing the table with a byte gives
the anchor's inner product with those eight bits, and shifting and adding across planes gives the full product.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 8


def pack(vectors: np.ndarray) -> np.ndarray:
    """Pack vectors into the fewest two's complement bit planes, sign plane first, with shape (plane, group, vector)."""
    num_planes = (
        max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length() + 1
    )
    planes = (
        (vectors >> shift & 1).astype(np.uint8) for shift in reversed(range(num_planes))
    )
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little").T for plane in planes]
    )


def subset_sums(anchors: np.ndarray, num_planes: int) -> np.ndarray:
    """Build subset-sum tables of shape (group, byte, anchor), as int32 if products with `num_planes` planes fit."""
    max_product = np.abs(anchors).sum(axis=1, dtype=np.float64).max() * 2.0 ** (
        num_planes - 1
    )
    num_groups = -(-anchors.shape[1] // GROUP_SIZE)
    components = np.zeros(
        (num_groups * GROUP_SIZE, len(anchors)),
        np.int32 if max_product < 2**31 else np.int64,
    )
    components[: anchors.shape[1]] = anchors.T
    tables = np.zeros((num_groups, 1 << GROUP_SIZE, len(anchors)), components.dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[bit::GROUP_SIZE, None]
        )
    return tables


def inner_products(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Compute inner products with shape (anchor, candidate). Dimensions missing from either side count as zero."""
    scores = np.zeros((packed.shape[2], tables.shape[2]), tables.dtype)
    lookup_buffer = np.empty_like(scores)
    for plane_idx, plane in enumerate(packed):
        scores <<= 1
        combine = np.add if plane_idx else np.subtract
        for table, subsets in zip(tables, plane):
            combine(
                scores,
                table.take(subsets, axis=0, out=lookup_buffer, mode="clip"),
                out=scores,
            )
    return np.ascontiguousarray(scores.T)
