from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from riskward.llm import super_kmers
from riskward.llm.substrings import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    perturb_text,
    split_words,
)
from tests.support import make_arrow_table, collect_dicts, collect_sorted_tuples


def brute_force_removed_positions(rows, width):
    """Return the positions of the words removed from each document, keyed by document ID."""
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_by_doc[doc_id] = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_by_doc[doc_id].update(range(start, start + width))
            seen.add(window)
    return removed_by_doc


@pytest.mark.parametrize(
    "width, bucket_bytes", [(20, 3 << 20), (20, 4000), (3, 3 << 20)]
)
def test_matches_brute_force(spark, width, bucket_bytes):
    passage = make_random_text(1, 60)
    line = make_random_text(2, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *[passage] * 50,
        passage.replace(" ", " \n\t"),
        passage.upper(),
        "echo " * 3000,
        f"{passage} {make_random_text(3, 5)} {passage}",
        *(" ".join(passage.split(" ")[:length]) for length in (19, 20, 21)),
        *(
            f"{make_random_text(seed, 15)} {line} {make_random_text(seed + 1000, 15)}"
            for seed in range(10, 300)
        ),
        *(perturb_text(make_random_text(4, 200), seed, 3) for seed in range(30)),
        make_random_text(5, 200_000) + " " + make_random_text(5, 1000),
    ]
    rows = list(
        zip(random.Random(0).sample(range(-(10**12), 10**12), len(texts)), texts)
    )
    removed_by_doc = brute_force_removed_positions(rows, width)
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    actual = collect_dicts(
        remove_repeated_passages(make_corpus_df(spark, rows), width, bucket_bytes)
    )
    assert len(actual) == len(rows)
    for row in actual:
        words, removed = words_by_doc[row["doc_id"]], removed_by_doc[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert {
            pos for span in row["removed"] for pos in range(span["start"], span["end"])
        } == removed
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta  b\nc  y\n"),
        (2, "p q r s"),
        (None, "a b c"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_passages(make_corpus_df(spark, rows), 3).select(
            "doc_id", "text"
        )
    ) == [
        *[(None, "a b c"), (1, "a b c"), (1, "a b c")],
        *[(2, " x\ty\n"), (2, "p q r s")],
    ]


def build_blocks(rows, num_buckets, hot_minimisers=()):
    batches = make_arrow_table(
        "doc_id long, text string, variant int", [(*row, 0) for row in rows]
    ).to_batches()
    return list(
        super_kmers.to_blocks(
            batches, 20, num_buckets, np.array(hot_minimisers, np.uint64)
        )
    )


def test_hot_minimiser_windows_are_spread_across_buckets():
    rows = [
        (n, f"{make_random_text(n, 3)} {make_random_text(0, 17)}")
        for n in range(1, 2000)
    ]
    minimisers, counts = np.unique_counts(
        super_kmers.compute_minimisers(pa.array([text for _, text in rows]), 20)
    )

    def max_bucket_fraction(hot_minimisers):
        blocks = pa.Table.from_batches(
            build_blocks(rows, 16, hot_minimisers)
        ).to_pandas()
        return blocks.groupby("bucket")["size"].sum().max() / blocks["size"].sum()

    assert (
        max_bucket_fraction(minimisers[counts > 100]) < 0.1
        and max_bucket_fraction([]) > 0.5
    )


def test_bucket_deduplicates_blocks_from_multiple_tasks(monkeypatch):
    monkeypatch.setattr(super_kmers, "_BYTES_AT_ONCE", 1000)
    blocks = [
        block
        for doc_id in (5, 9, 2, 7, 2, 3)
        for block in build_blocks([(doc_id, make_random_text(1, 60))], 1)
    ]
    spans = pa.Table.from_batches(
        super_kmers.find_repeats_in_bucket(blocks, 20)
    ).to_pandas()
    assert spans.groupby("doc_id")["windows"].sum().to_dict() == {
        3: 41,
        5: 41,
        7: 41,
        9: 41,
    }


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert (
        collect_sorted_tuples(remove_repeated_passages(make_corpus_df(spark, []))) == []
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(make_corpus_df(spark, [(1, None), (2, "a")]))
    ) == [(1, "", 0, 0, []), (2, "a", 1, 0, [])]
