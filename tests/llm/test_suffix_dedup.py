from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskward.llm import bucket_pointers
from riskward.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    perturb_text,
)
from tests.support import collect_dicts


def brute_force_dedup(rows, length):
    """Yield each row's ID, retained bytes and removed ranges by counting every substring of ``length`` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, retained, tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        )


def assert_matches_brute_force(spark, rows, length, **kwargs):
    result_rows = collect_dicts(
        remove_repeated_bytes(make_corpus_df(spark, rows), length, **kwargs)
    )
    actual = [
        (
            row["doc_id"],
            row["kept"],
            tuple(tuple(span.values()) for span in row["removed"]),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))
    assert all(
        row["n_bytes"] == len(row["kept"]) + row["n_removed"] for row in result_rows
    )
    return result_rows


@pytest.mark.parametrize("depth", [1, 8, 9, 200])
def test_suffix_array_is_sorted_to_requested_depth(depth):
    rng = random.Random(depth)
    for text in (
        b"",
        b"a",
        b"a" * 999,
        b"ab\xff" * 400,
        bytes(rng.choices(b"ab", k=40_000)) * 2,
    ):
        suffix_array = bucket_pointers.build_suffix_array(
            np.frombuffer(text, np.uint8), depth
        ).tolist()
        assert sorted(suffix_array) == list(range(len(text)))
        assert (
            prefixes := [text[offset : offset + depth] for offset in suffix_array]
        ) == sorted(prefixes)


def test_removes_duplicate_texts_passages_and_overlaps_and_handles_edge_cases(spark):
    passage = make_random_text(1, 90)
    at_min_length = "".join(map(str, range(900, 967)))[:200]
    too_short = "<" + "é" * 99
    texts = [
        *(
            make_random_text(2, 300),
            make_random_text(2, 300),
            perturb_text(make_random_text(2, 300), 1, 4),
            make_random_text(3, 40_000),
            make_random_text(3, 40_000)[99:70_000],
        ),
        *(
            f"{make_random_text(4, 50)} {passage}",
            f"{passage}|{make_random_text(5, 50)}|{passage}",
            passage[:150],
            passage[150:300],
        ),
        *(
            f"a{at_min_length}b",
            f"c{at_min_length}d",
            f"a{too_short}b",
            f"c{too_short}d",
        ),
        *(
            "x" * 200,
            "y" * 201,
            "z" * 5000,
            "0123456789abcdef" * 14,
            f"é{make_random_text(6, 60)}😀",
            f"è{make_random_text(6, 60)}😁",
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        *[(50, make_random_text(7, 60))] * 2,
        (50, make_random_text(8, 60)),
        (None, passage),
        (None, make_random_text(9, 60)),
    ]
    results_by_id = {
        row["doc_id"]: row for row in assert_matches_brute_force(spark, rows, 200)
    }
    assert [results_by_id[doc_id]["text"] for doc_id in (0, 9, 14, 17)] == [
        "",
        "ab",
        "",
        "é�",
    ]
    assert results_by_id[11]["n_removed"] == results_by_id[13]["n_removed"] == 0


@pytest.mark.parametrize("length", [1, 5, 40])
def test_matches_brute_force_with_hot_anchors(spark, length):
    rng = random.Random(length)
    phrase = "the same stock phrase in every text"
    texts = [
        "".join(rng.choices("abc", k=20)) + phrase + "".join(rng.choices("abc", k=20))
        for _ in range(300)
    ]
    assert_matches_brute_force(
        spark,
        list(enumerate([*texts, make_random_text(1, 200), "Q"])),
        length,
        crowded_from=3,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_corpus_df(spark, [])).isEmpty()
