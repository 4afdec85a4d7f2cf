"""Audit how term distributions differ between the sources of a language, using exact integer arithmetic.

A term's share of a source or language is its add-one smoothed frequency in parts per billion, rounded down, plus
one. The chi-square divergence of shares p from shares q is the sum over all terms of floor((p - q)^2 / q).

All terms that a source never uses have the same minimum share. Each divergence is therefore computed for an all-zero
count vector first, then corrected for the entries of the source's sparse vector. Each block of terms is evaluated in
its own task, and the more sources a language has, the fewer terms a block holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskward.llm import tokens
from riskward.llm.corpus import keep
from riskward.llm.term_counts import BLOCK_KEY, count_terms
from riskward.operators.columns import aggregate, with_columns, project, union_by_name

_GROUP_COLUMNS = ["lang", "source"]
_FIXED_POINT_SCALE = 10**9
_MAX_BLOCK_TERMS = 1 << 14
_MAX_BLOCK_ENTRIES = 1 << 21
_REPORT_SCHEMA = "lang string, source string, part string, item string, value long"


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    shelf_bytes: int = 32 << 20,
) -> DataFrame:
    """Compare the term distribution of each ``source`` with the other sources of its ``lang`` and the whole language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and a 1-based ``rank``, with ties broken by item. In
    part ``pair`` the items are all other sources of the language, and the value is the divergence from each. In part
    ``term`` they are the source's ``top_terms`` most overrepresented terms relative to its language. Only terms in at
    least ``min_documents`` documents of the language count; see ``count_terms`` for this and for ``shelf_bytes``.

    Nulls are treated as empty strings. A source without terms still has ``pair`` rows, whose values are 0 if the
    language has no terms. Duplicate rows count as separate documents, and ``text`` is never sampled or truncated.
    """
    texts = project(
        docs,
        [],
        {
            name: f"make_valid_utf8(coalesce(string({name}), ''))"
            for name in (*_GROUP_COLUMNS, "text")
        },
    )
    groups = keep(texts.select(_GROUP_COLUMNS).distinct())
    max_sources = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    terms_per_block = min(_MAX_BLOCK_ENTRIES // max_sources + 1, _MAX_BLOCK_TERMS)
    term_counts = count_terms(texts, min_documents, terms_per_block, shelf_bytes)

    source_totals = aggregate(
        union_by_name([groups, term_counts.vectors]),
        _GROUP_COLUMNS,
        {"uses": "sum(total)"},
    )
    vocab_sizes = aggregate(
        term_counts.vocabulary, ["lang"], {"kept": "sum(array_size(terms))"}
    )
    # Pair every source with every block of its language. A language without terms gets one empty block.
    source_blocks = (
        source_totals.join(vocab_sizes, "lang", "left")
        .join(term_counts.vocabulary.select(BLOCK_KEY), "lang", "left")
        .fillna(0)
    )
    blocks = union_by_name(
        [
            source_blocks.join(term_counts.vectors, [*BLOCK_KEY, "source"], "left"),
            term_counts.vocabulary,
        ]
    )

    def evaluate_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _TermBlock.of(pa.concat_batches(list(batches)))
        yield from block.divergences()
        yield from block.overused(top_terms)

    block_scores = blocks.groupBy(BLOCK_KEY).applyInArrow(
        evaluate_block, _REPORT_SCHEMA
    )
    total_scores = keep(
        aggregate(
            block_scores, [*_GROUP_COLUMNS, "part", "item"], {"value": "sum(value)"}
        )
    )
    rank = {
        "rank": "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    }
    pairs, terms = (
        with_columns(total_scores.filter(col("part") == part), rank)
        for part in ("pair", "term")
    )
    return pairs.union(terms.filter(col("rank") <= top_terms))


@dataclass(frozen=True)
class _TermBlock:
    """A block of one language's vocabulary.

    ``places`` (term indices) and ``shares`` are ragged arrays with one row per source.
    """

    lang: pa.Scalar
    sources: pa.Array
    terms: pa.Array
    bounds: np.ndarray
    places: np.ndarray
    shares: np.ndarray
    least_shares: np.ndarray
    language_shares: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _TermBlock:
        terms = batch["terms"].flatten()
        vectors = batch.filter(batch["source"].is_valid())
        (term_indices, bounds), (counts, _) = (
            tokens.from_list_array(vectors[name]) for name in ("places", "counts")
        )
        source_totals = vectors["uses"].to_numpy()
        vocab_size = max(vectors["kept"][0].as_py(), 1)
        language_counts = np.zeros(len(terms), np.int64)
        np.add.at(language_counts, term_indices, counts)
        shares = _fixed_point_share(
            counts, (source_totals + vocab_size)[tokens.bounds_to_row_indices(bounds)]
        )
        min_shares = _fixed_point_share(
            np.zeros_like(source_totals), source_totals + vocab_size
        )
        language_shares = _fixed_point_share(
            language_counts, source_totals.sum() + vocab_size
        )
        return cls(
            batch["lang"][0],
            vectors["source"],
            terms,
            bounds,
            term_indices,
            shares,
            min_shares,
            language_shares,
        )

    def divergences(self) -> Iterator[pa.RecordBatch]:
        """Yield this block's contribution to the divergence of every source from every other source."""
        source_indices = np.arange(len(self.sources))
        min_shares = self.least_shares[tokens.bounds_to_row_indices(self.bounds)]
        for reference, (start, end) in enumerate(pairwise(self.bounds)):
            reference_shares = np.full(len(self.terms), self.least_shares[reference])
            reference_shares[self.places[start:end]] = self.shares[start:end]
            unique_shares, counts = np.unique(reference_shares, return_counts=True)
            q = reference_shares[self.places]
            corrections = tokens.sums(
                _chi_square_term(self.shares, q) - _chi_square_term(min_shares, q),
                self.bounds,
            )
            values = (
                _chi_square_term(self.least_shares[:, None], unique_shares) @ counts
                + corrections
            )
            other_sources = np.delete(source_indices, reference)
            yield self._items(
                other_sources,
                "pair",
                pa.repeat(self.sources[reference], len(other_sources)),
                values[other_sources],
            )

    def overused(self, top_terms: int) -> Iterator[pa.RecordBatch]:
        """Yield each source's most overrepresented terms in this block, as candidates for its global top terms."""
        q = self.language_shares[self.places]
        for source, (start, end) in enumerate(pairwise(self.bounds)):
            overrepresented = start + np.flatnonzero(
                self.shares[start:end] > q[start:end]
            )
            terms = self.terms.take(self.places[overrepresented])
            values = _chi_square_term(self.shares[overrepresented], q[overrepresented])
            items = self._items(
                np.full(len(overrepresented), source), "term", terms, values
            )
            yield items.sort_by([("value", "descending"), ("item", "ascending")])[
                :top_terms
            ]

    def _items(
        self, source_indices: np.ndarray, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        group_cols = {
            "lang": pa.repeat(self.lang, len(items)),
            "source": self.sources.take(source_indices),
        }
        return pa.record_batch(
            group_cols
            | {"part": pa.repeat(part, len(items)), "item": items, "value": values}
        )


def _fixed_point_share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute smoothed shares, using Python integers from nine billion occurrences on to avoid int64 overflow."""
    safe_counts = (
        counts.astype(object)
        if counts.max(initial=0) >= 9 * _FIXED_POINT_SCALE
        else counts
    )
    return (1 + _FIXED_POINT_SCALE * (safe_counts + 1) // totals).astype(np.int64)


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q
