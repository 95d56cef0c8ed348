"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.brute_force import min_node_by_component
from tests.support import assert_matches_sql, data_folder, make_df, collect_sorted_rows
from yardmart.llm import bounded, queries
from yardmart.llm.components import connected_components
from yardmart.llm.minmax import MinMaxScheme
from yardmart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def brute_force_groups(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if 100 * len(shingles[src] & shingles[dst])
        >= 80 * len(shingles[src] | shingles[dst])
        > 0
    ]
    group_ids = min_node_by_component(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def test_minmax_signatures_give_unbiased_jaccard_estimate():
    rng = np.random.default_rng(0)
    scheme = MinMaxScheme()
    matches = []
    for _ in range(400):
        union = rng.integers(0, 1 << 64, 10, np.uint64)
        matches.append(scheme.signature(union[:9]) == scheme.signature(union[1:]))
    min_matches, max_matches = np.hsplit(np.array(matches), 2)
    assert len(scheme.multipliers) * 2 == scheme.length
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.8, 0.8), abs=0.01
    )
    assert np.corrcoef(min_matches.ravel(), max_matches.ravel())[0, 1] < -0.05


def test_connected_components_handles_long_chains_and_stars():
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 300)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:200]),
        (7000, 7001),
    ]
    roots = min_node_by_component([*nodes, 7000, 7001], edges)
    components_df = connected_components(make_df("one long, other long", edges * 2))
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_skewed_buckets_near_threshold_match_brute_force():
    rng = random.Random(4)

    def random_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    prefix = random_words(60)
    original = random_words(100)
    window_source = random_words(130)
    boundary_doc = random_words(11)
    texts = [prefix + random_words(rng.randrange(5, 25)) for _ in range(90)]
    for _ in range(90):
        edit_positions = set(rng.sample(range(100), rng.randrange(2, 6)))
        texts.append(
            [
                random_words(1)[0] if i in edit_positions else word
                for i, word in enumerate(original)
            ]
        )
    texts += [window_source[start : start + 80] for start in range(0, 50, 7)]
    texts += [
        boundary_doc,
        boundary_doc[:9],
        boundary_doc[3:],
        *[random_words(30)] * 40,
        long_doc := random_words(30_000),
        long_doc[3000:],
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one",
        " ONE\t",
        "É b",
        "é b",
        "a\xa0b",
        "a b",
        "a a a",
        "A\x0bA",
    ]
    texts = [" ".join(words) for words in texts] + edge_cases
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))

    df = make_df("doc_id long, text string", rows).selectExpr(
        "*", "0 AS id", "'x' AS kept"
    )
    groups_df = group_near_duplicates(df, MinMaxScheme(shingle_words=2), tile_weight=8)
    assert collect_sorted_rows(groups_df.drop("n_rows")) == brute_force_groups(rows, 2)


def test_deduplication_keeps_one_intact_row_per_group(monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 0)
    text = " ".join(f"w{i}" for i in range(60))
    expected = [
        (None, text, "a"),
        (1, text, None),
        (3, "the longer one of two texts", "b"),
    ]
    expected += [(4, "", "c")]
    duplicates = [(2, text + " end", "d"), (3, "short", "e"), expected[1], expected[3]]
    df = make_df("doc_id long, text string, version string", expected + duplicates)
    assert collect_sorted_rows(drop_near_duplicates(df)) == expected


def test_empty_input_returns_no_groups():
    assert (
        collect_sorted_rows(
            group_near_duplicates(make_df("doc_id long, text string", []))
        )
        == []
    )


def test_near_duplicate_documents_query_matches_sql(spark):
    sf_dir = data_folder("sf0.01")
    groups_df = queries.near_duplicate_documents(spark, sf_dir)
    assert_matches_sql(groups_df, queries.DOCUMENT_GROUPS_SQL, sf_dir)
