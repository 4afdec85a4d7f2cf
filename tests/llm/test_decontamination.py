from __future__ import annotations

import re

import pytest

from riskward.llm import decontamination
from riskward.llm.decontamination import decontaminate, find_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    perturb_text,
    uses_python_udf,
)
from tests.support import make_df, collect_sorted_tuples


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def brute_force_contamination(docs, items, percent):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def build_shingles(text, width):
        return set(zip(*(tokenize(text)[offset:] for offset in range(width))))

    widths = {item_id: min(5, len(tokenize(text))) for item_id, text in items}
    shingles_by_item = {
        item_id: build_shingles(text, widths[item_id])
        for item_id, text in items
        if widths[item_id]
    }
    for doc_id, text in docs:
        doc_shingles = {
            width: build_shingles(text, width) for width in set(widths.values())
        }
        for item_id, item_shingles in shingles_by_item.items():
            if 100 * (
                overlap := len(item_shingles & doc_shingles[widths[item_id]])
            ) >= percent * len(item_shingles):
                yield doc_id, item_id, overlap / len(item_shingles)


@pytest.mark.parametrize(("percent", "broadcast"), [(80, True), (50, False)])
def test_contamination_matches_brute_force(spark, monkeypatch, percent, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", 0)
    questions = [
        make_random_text(length, length)
        for length in (3, 5, 6, 9, 14, 19, 20, 35, 36, 70, 300)
    ]
    questions += [
        f"{make_random_text(1, 12)} {make_random_text(seed, 8)}"
        for seed in range(400, 412)
    ]
    items = list(enumerate([*questions, questions[4], *EDGE_CASE_TEXTS]))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(n, 30)} {perturb_text(item, n, n % 5)} end"
            for n, item in enumerate(questions * 8, start=1000)
        ),
        questions[7].upper().replace(" ", " |\n"),
        f"{make_random_text(2, 60_000)} {questions[5]} {questions[9]}",
    ]
    result_df = find_contamination(
        make_corpus_df(spark, enumerate(texts)),
        make_benchmark_df(spark, items),
        percent,
    )
    expected = sorted(brute_force_contamination(list(enumerate(texts)), items, percent))
    assert (
        collect_sorted_tuples(result_df) == expected
        and len({row[2] for row in expected}) > 10
    )
    assert not uses_python_udf(result_df)


def test_decontaminate_filters_rows_independently_and_preserves_columns(spark):
    item_text = "a b c d e f g h i"
    clean_text = "b c d e f g h"
    rows = [
        (1, "x a b c d e f g h"),
        (1, clean_text),
        (None, item_text),
        (None, clean_text),
        (2, None),
        (2, None),
    ]
    docs = make_corpus_df(spark, rows)
    clean_df = decontaminate(docs, make_benchmark_df(spark, [(None, item_text)]))
    assert clean_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_tuples(clean_df)] == [
        (None, clean_text),
        (1, clean_text),
        (2, None),
        (2, None),
    ]


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, make_random_text(n, 30)) for n in range(10_000)]
    result_df = find_contamination(
        make_corpus_df(spark, [(1, "\n".join(text for _, text in items))]),
        make_benchmark_df(spark, items),
    )
    assert collect_sorted_tuples(result_df) == [(1, n, 1.0) for n in range(10_000)]


def test_single_word_item_is_ignored_unless_min_item_words_is_lowered(spark, caplog):
    docs = make_corpus_df(spark, [(1, "the cat"), (2, "a dog")])
    items = make_benchmark_df(spark, [(1, "The")])
    assert (
        decontaminate(docs, items).count() == 2
        and "1 benchmark items have fewer than 5 words" in caplog.text
    )
    assert decontaminate(docs, items, min_item_words=1).count() == 1


def test_empty_tables(spark):
    assert (
        collect_sorted_tuples(
            find_contamination(
                make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "a b c")])
            )
        )
        == []
    )
    assert (
        decontaminate(
            make_corpus_df(spark, [(1, "a b c")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
