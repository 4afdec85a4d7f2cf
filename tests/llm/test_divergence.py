from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from riskward.llm.divergence import audit_sources
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus_df, make_random_text
from tests.support import collect_sorted_tuples

EXTRA_COLUMNS = "lang string, source string"


def reference_divergence(rows, top_terms):
    docs_by_lang = defaultdict(lambda: defaultdict(list))
    for _, text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        docs_by_lang[lang or ""][source or ""].append(
            re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        )
    for lang, sources in docs_by_lang.items():
        all_docs = [doc for docs in sources.values() for doc in docs]
        vocab = [
            term
            for term, n in Counter(
                term for doc in all_docs for term in set(doc)
            ).items()
            if n >= 3
        ]
        counts = {
            source: Counter(term for doc in docs for term in doc)
            for source, docs in sources.items()
        }
        counts[None] = sum(counts.values(), Counter())
        totals = {
            source: sum(count[term] + 1 for term in vocab)
            for source, count in counts.items()
        }
        freqs = {
            name: {t: 1 + 10**9 * (count[t] + 1) // totals[name] for t in vocab}
            for name, count in counts.items()
        }
        for source in sources:
            p, q = freqs[source], freqs[None]
            other_freqs = {other: freqs[other] for other in sources if other != source}
            pairs = [
                (-sum((p[t] - r[t]) ** 2 // r[t] for t in vocab), other)
                for other, r in other_freqs.items()
            ]
            overrepresented = [
                (-((p[t] - q[t]) ** 2 // q[t]), t)
                for t in vocab
                if counts[source][t] and p[t] > q[t]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(overrepresented)[:top_terms]),
            ):
                yield from (
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                )


@pytest.mark.parametrize(
    "shelf_bytes", [32 << 20, 40_000], ids=["one shelf", "several shelves"]
)
def test_audit_matches_reference_implementation(spark, shelf_bytes):
    rows = [(n, make_random_text(n, 150), "long", f"source {n % 3}") for n in range(30)]
    rows += [
        (30, make_random_text(30, 30_000).upper(), "long", "book"),
        (31, "123 ...", "long", "no terms"),
    ]
    rows += [
        (None, text, None, source)
        for text in EDGE_CASE_TEXTS
        for source in (None, "", "é", "é")
    ]
    rows += [(40, "Tie tié tie_b😀 ", None, "ties")] * 3
    rows += [
        (50, "rare words", "no terms", "a"),
        (51, None, "no terms", "b"),
        (52, None, "no text", "a"),
    ]
    actual = collect_sorted_tuples(
        audit_sources(
            make_corpus_df(spark, rows, EXTRA_COLUMNS),
            top_terms=25,
            shelf_bytes=shelf_bytes,
        )
    )
    assert actual == sorted(reference_divergence(rows, 25))
    assert ("no terms", "a", "pair", "b", 0, 1) in actual


def test_empty_table_returns_no_rows(spark):
    result_df = audit_sources(make_corpus_df(spark, [], EXTRA_COLUMNS))
    assert result_df.isEmpty() and result_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]
