"""Test SimHash fingerprints, BK-trees and connected components against reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loadsweep.llm import queries, simhash
from loadsweep.llm.bk_tree import BkForest
from loadsweep.llm.components import STAR_EDGE_SCHEMA, connected_components
from loadsweep.llm.simhash import SimHash
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    prose,
    table,
)
from tests.support import collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(fingerprints):
    roots = {}
    for root in sorted(fingerprints):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for node in queue:
            neighbors = [
                n
                for n, value in fingerprints.items()
                if (value ^ fingerprints[node]).bit_count() <= 3
            ]
            queue += [n for n in neighbors if n not in roots]
            roots.update(dict.fromkeys(neighbors, root))
    return roots


def generate_similar_fingerprints(count, bits):
    """Generate fingerprints by flipping 1-5 of `bits` in earlier ones, giving many matches and near misses."""
    rng, values = random.Random(3), {2**63 + 12345}
    while len(values) < count:
        values.add(
            rng.choice(sorted(values))
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
        )
    return rng.sample(sorted(values), count)


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c d", "a b c " * 5, prose(1)]
)
def test_fingerprint_matches_reference(text):
    assert SimHash().fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_large_text():
    text = f"{prose(2, 200_000)} {'x' * 1_500_000} the end"
    assert SimHash().fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_forest_search_matches_brute_force_within_bucket(radius):
    values = generate_similar_fingerprints(700, range(64))
    buckets, ids = np.arange(700) % 2, np.arange(700)
    forest = BkForest.build(buckets, to_signed_int64(values), ids)
    matches = [
        pair
        for batch in forest.search(ids % 3, to_signed_int64(values), radius)
        for pair in zip(*batch)
    ]
    pairs_in_radius = [
        (a, b)
        for a in range(700)
        for b in range(700)
        if (values[a] ^ values[b]).bit_count() <= radius
    ]
    assert sorted(matches) == [(a, b) for a, b in pairs_in_radius if a % 3 == b % 2]


@pytest.mark.parametrize("corpus_size", [10, 10**9, 10**12])
def test_near_duplicates_share_blocking_key_at_any_corpus_size(corpus_size):
    masks = simhash.key_masks(3, corpus_size)
    rng = random.Random(0)
    assert corpus_size / 2 ** min((mask % 2**64).bit_count() for mask in masks) <= 4096
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize(("broadcast_bytes", "corpus_size"), [(10**7, 500), (0, 10**9)])
def test_components_are_complete_when_all_fingerprints_share_a_bucket(
    spark, monkeypatch, broadcast_bytes, corpus_size
):
    masks = simhash.key_masks(3, corpus_size)
    monkeypatch.setattr(simhash, "key_masks", lambda *_: masks)
    values = generate_similar_fingerprints(
        500, [bit for bit in range(64) if not masks[0] >> bit & 1]
    )
    fingerprints_df = make_df(
        spark,
        "id bigint, fingerprint bigint",
        list(enumerate(to_signed_int64(values).tolist())),
    )
    edges = simhash.build_similarity_edges(
        fingerprints_df, SimHash(shard_rows=120, broadcast_bytes=broadcast_bytes)
    )
    expected = reference_components(dict(enumerate(values)))
    assert dict(collect_tuples(connected_components(edges), "*")) == {
        n: root for n, root in expected.items() if n != root
    }


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(-50, 100), 150)
    edges = make_df(
        spark,
        STAR_EDGE_SCHEMA,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
    )
    assert collect_tuples(connected_components(edges, links_per_task=10), "*") == [
        (node, -50) for node in range(-49, 100)
    ]


def test_deduplication_handles_edge_cases_and_keeps_one_row_per_group(spark):
    long_text = prose(4, 3000)
    rows = [
        (1, None),
        (2, " "),
        (3, long_text),
        (3, long_text),
        (4, long_text.upper()),
        (5, f"{long_text} more"),
        (6, prose(5)),
    ]
    docs = make_documents(spark, [*rows, (None, long_text), (None, prose(6))])
    groups = collect_tuples(
        simhash.find_near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, 3),
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 3),
        (5, 3),
        (6, 6),
    ]
    deduped_df = simhash.drop_near_duplicates(docs)
    assert collect_tuples(deduped_df, "doc_id") == [(None,), (1,), (3,), (6,)]
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df
    )
    assert simhash.drop_near_duplicates(docs.limit(0)).isEmpty()


def test_deduplicates_by_text_when_ids_are_duplicated_or_null(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        ("x", a),
        ("y", a),
        ("y", b),
        ("y", c),
        ("z", c),
        (None, d),
        (None, d),
        (None, a),
    ]
    deduped_df = simhash.drop_near_duplicates(
        make_df(spark, "url string, body string", rows), id_col="url", text_col="body"
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        [("x", a), ("y", b), ("y", c), (None, d)]
    )


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, prose(1), "xa", source) for source in "abcdef"]
    forward_df, reversed_df = (
        make_documents(spark, order).selectExpr("*", "map(1, 2) AS tags")
        for order in (rows, rows[::-1])
    )
    assert (
        simhash.drop_near_duplicates(forward_df).collect()
        == simhash.drop_near_duplicates(reversed_df).collect()
    )


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in table(data_dir, "documents")
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in sorted(reference_components(fingerprints).items())
    ]
    assert collect_tuples(queries.simhash_groups(spark, data_dir), "*") == expected
