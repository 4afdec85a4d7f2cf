from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from riskward.llm.components import connected_components
from riskward.llm.corpus import keep
from riskward.llm.jaccard import JaccardJoin
from riskward.llm.rtree import (
    CountVectorRTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from riskward.llm.tokens import counts_to_bounds
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    perturb_text,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def shingles(text):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(min(len(words), max(len(words) - 4, 1)))
    )


def brute_force_links(rows, percent):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if union and 100 * overlap >= percent * union
    ]


def brute_force_components(ids, edges):
    component = {node: node for node in ids}
    for a, b, *_ in edges:
        low, high = sorted((component[a], component[b]))
        component = {
            node: low if label == high else label for node, label in component.items()
        }
    return component


@pytest.fixture(scope="module")
def rows():
    base = make_random_text(1, 150)
    footer = make_random_text(2, 40)
    words = make_random_text(3, 400).split(" ")
    variant = perturb_text(base, 999, 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        *(perturb_text(base, seed, seed % 7) for seed in range(90)),
        *(perturb_text(variant, seed, seed % 3) for seed in range(100, 130)),
        *(f"{make_random_text(seed, seed % 12)} {footer}" for seed in range(200, 240)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(words[:length]) for length in range(3, 30)),
        *(make_random_text(seed, 25, ["a"]) for seed in range(10)),
        make_random_text(4, 30_000),
        perturb_text(make_random_text(4, 30_000), 5, 300),
    ]
    return list(
        zip(random.Random(0).sample(range(-(10**12), 10**12), len(texts)), texts)
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tile_places=8),
        JaccardJoin(percent=55, tile_places=16),
    ],
)
def test_components_match_brute_force(spark, rows, join):
    component = brute_force_components(
        dict(rows), brute_force_links(rows, join.percent)
    )
    expected = sorted(
        (doc_id, len(shingles(text)), component[doc_id]) for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(join.components(make_corpus_df(spark, rows))) == expected
    )


def test_links_match_brute_force(spark, rows):
    members_df, pairs_df = JaccardJoin(tile_places=16).links(
        make_corpus_df(spark, rows)
    )
    class_by_doc = {
        doc_id: class_id for doc_id, _, class_id in collect_sorted_tuples(members_df)
    }
    links = brute_force_links(rows, 80)
    assert class_by_doc == brute_force_components(
        dict(rows), [link for link in links if link[2] == 1]
    )
    assert collect_sorted_tuples(pairs_df) == sorted(
        {(*sorted((class_by_doc[a], class_by_doc[b])), j) for a, b, j in links if j < 1}
    )


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    eight_words = "a b c d e f g h"
    nine_words = "A B C D E F G H I"
    seven_words = "b c d e f g h"
    docs = make_corpus_df(
        spark,
        [
            (5, eight_words),
            (3, nine_words),
            (3, nine_words),
            (4, seven_words),
            (None, nine_words),
            (8, "x"),
            (8, "y"),
            (9, "y"),
        ],
    )
    assert collect_sorted_tuples(JaccardJoin().components(docs)) == [
        *[(None, 5, None), (3, 5, 3), (3, 5, 3), (4, 3, 4)],
        *[(5, 4, 3), (8, 1, 8), (8, 1, 8), (9, 1, 8)],
    ]
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df)] == [
        None,
        3,
        4,
        8,
        8,
    ]


def test_empty_table(spark):
    assert (
        collect_sorted_tuples(JaccardJoin().components(make_corpus_df(spark, []))) == []
    )


def test_rtree_returns_exactly_the_pairs_whose_overlap_bound_meets_threshold():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 300)
    points = build_count_vectors(
        rng.integers(-(2**62), 2**62, sizes.sum()), counts_to_bounds(sizes)
    )
    overlap_bound = np.minimum(points[:, None], points).sum(axis=2, dtype=int)
    expected = set(
        zip(
            *np.nonzero(
                meets_jaccard_threshold(overlap_bound, sizes[:, None], sizes, 70)
            )
        )
    )
    assert len(sizes) < len(expected) < len(sizes) ** 2 / 10
    assert (
        set(zip(*CountVectorRTree(points, sizes).search(points, sizes, 70))) == expected
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    components_df = connected_components(make_df(spark, "a long, b long", edges), keep)
    assert collect_sorted_tuples(components_df) == [
        *((n, 0) for n in range(1, 200)),
        *((n, 500) for n in [*range(501, 600), 999]),
    ]
