"""Detect benchmark items in documents by MinHash containment search. Runs without Python on executors.

A 40-word item inside a book has a Jaccard similarity near zero, so only the items are sketched, and each sketch is
probed with all shingles of a document. Items are partitioned by size, in powers of two. A partition's upper bound
sets the length k of its bottom-k sketches, and its lower bound prunes documents too short to contain its items.
Since k exceeds the number of shingles that may be missing from a match, there are no false negatives. Candidates
are then verified by joining on the shingles themselves, so the cost per document is linear in its length plus the
length of its candidate items.

Words are lowercased runs of letters and digits, so punctuation and markup cannot mask a match. An item shorter than
a shingle is matched as a single phrase, and an item without words never matches.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    split,
    transform,
    xxhash64,
)

from riskward.llm.arrays import bind
from riskward.llm.corpus import MAX_BROADCAST_ROWS, keep, text_or_empty
from riskward.session import broadcast_if_small

logger = logging.getLogger(__name__)

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# A candidate must match at least this many sketch values, so a single common phrase is not enough.
_MIN_HITS = 3
# Shingles shared by more items than this count as question templates, and enter a sketch only as a last resort.
_TEMPLATE_ITEM_THRESHOLD = 8
_MAX_BROADCAST_BYTES = 64 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Find the documents that contain at least ``percent`` of a benchmark item's distinct ``width``-word shingles.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id`` and ``containment``, from 0 to 1.
    Null ids are preserved. Duplicate ids produce one row, with the highest containment.
    """
    matches = _find_contained_items(docs, benchmark, percent, width)
    item_ids = benchmark.select(_item_key(), "item_id").distinct()
    return (
        matches.join(item_ids, "item")
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    width: int = 5,
    min_item_words: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item, keeping all columns. Rows are checked independently.

    An item consisting of one common word would remove the whole corpus, so items shorter than ``min_item_words``
    are ignored and their count is logged as a warning. ``find_contamination`` still reports them.
    """
    n_words = F.size(_tokenize_text())
    if n_short_items := benchmark.filter(
        (n_words > 0) & (n_words < min_item_words)
    ).count():
        logger.warning(
            "%d benchmark items have fewer than %d words and remove no document",
            n_short_items,
            min_item_words,
        )
    matches = _find_contained_items(
        docs, benchmark.filter(n_words >= min_item_words), percent, width
    )
    contaminated = broadcast_if_small(
        keep(matches.select("doc_id", "doc").distinct()), MAX_BROADCAST_ROWS
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        _doc_key(docs) == contaminated["doc"]
    )
    return docs.join(contaminated, join_condition, "left_anti")


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, percent: int, width: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    items = keep(_shingle_items(benchmark, width))
    item_bytes = F.sum(
        octet_length(array_join("shingles", "")) + 64 * F.size("shingles")
    )
    widths, estimated_bytes = items.agg(collect_set("width"), item_bytes).first()
    widths = sorted(widths) or [width]

    keyed_docs = docs.select("doc_id", _doc_key(docs).alias("doc"), "text")
    candidates = keep(
        _find_candidates(
            keyed_docs, keep(_build_sketches(items, percent, width)), widths
        )
    )
    item_shingles = items.select(
        "item", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    if (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES:
        item_shingles = broadcast(item_shingles)
    candidate_docs = keyed_docs.join(
        broadcast_if_small(candidates, MAX_BROADCAST_ROWS), "doc", "left_semi"
    )
    doc_shingles = candidate_docs.select(
        "doc_id", "doc", explode_outer(_build_shingles(widths)).alias("shingle")
    )
    relevant_shingles = doc_shingles.join(
        item_shingles, "shingle", "left_semi"
    ).distinct()
    matched = relevant_shingles.join(
        candidates.join(item_shingles, "item"), ["doc", "shingle"]
    )
    overlaps = (
        matched.groupBy("doc_id", "doc", "item", "size")
        .count()
        .filter(f"100 * count >= {percent} * bigint(size)")
    )
    return overlaps.selectExpr("doc_id", "doc", "item", "count / size AS containment")


def _shingle_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct item with its distinct ``shingles`` and their ``width``."""
    non_empty_items = benchmark.select(
        _item_key(), "text", F.size(_tokenize_text()).alias("n_words")
    ).filter("n_words > 0")
    full_shingles = F.slice(
        _build_shingles([width]), 1, greatest(col("n_words") - width + 1, lit(1))
    )
    return non_empty_items.dropDuplicates(["item"]).select(
        "item",
        least("n_words", lit(width)).alias("width"),
        array_distinct(full_shingles).alias("shingles"),
    )


def _build_sketches(items: DataFrame, percent: int, width: int) -> DataFrame:
    """Return one row per sketch ``value``, with the minimum hits (``needed``) and document length (``least_words``)."""
    hashes = items.select(
        "item",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("value"),
    )
    hashes = hashes.withColumn(
        "value",
        xxhash64(*(get(split("value", " "), offset) for offset in range(width))),
    )
    templates = (
        hashes.groupBy("value").count().filter(col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(asc_nulls_first("count"), "value")
    )

    def max_missing_shingles(size: Column) -> Column:
        return floor(size * (100 - percent) / 100)

    lower_bound = F.pow(2, length(F.bin("size")) - 1).cast("long")
    sketch_size = least("size", max_missing_shingles(2 * lower_bound - 1) + _MIN_HITS)
    return (
        hashes.join(templates, "value", "left")
        .withColumn("rank", rank)
        .filter(col("rank") <= sketch_size)
        .select(
            "value",
            "item",
            (sketch_size - max_missing_shingles(col("size"))).alias("needed"),
            (lower_bound - max_missing_shingles(lower_bound)).alias("least_words"),
        )
    )


def _find_candidates(
    keyed_docs: DataFrame, sketches: DataFrame, widths: Sequence[int]
) -> DataFrame:
    # Zip shifted copies of the word array: unlike a higher-order function, this supports code generation.
    word_cols = [f"word_{offset}" for offset in range(max(widths))]
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(name)
        for offset, name in enumerate(word_cols)
    ]
    return (
        keyed_docs.select("doc", _tokenize_text().alias("words"))
        .select("doc", "words", F.size("words").alias("n_words"))
        .select("doc", "n_words", inline(arrays_zip(*shifted)))
        .select(
            "doc",
            "n_words",
            explode(array(*(xxhash64(*word_cols[:width]) for width in widths))).alias(
                "value"
            ),
        )
        .join(broadcast_if_small(sketches, MAX_BROADCAST_ROWS), "value")
        .filter(col("n_words") >= col("least_words"))
        .groupBy("doc", "item", "needed")
        .agg(count_distinct("value").alias("hits"))
        .filter(col("hits") >= col("needed"))
        .select("doc", "item")
    )


def _doc_key(docs: DataFrame) -> Column:
    """Return a non-null join key that distinguishes documents with the same text but different ids."""
    return xxhash64(docs["doc_id"], docs["text"])


def _item_key() -> Column:
    return xxhash64("text").alias("item")


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _build_shingles(widths: Sequence[int]) -> Column:
    """Build a shingle of each width starting at each word. Shingles at the end of the text are truncated."""

    def build_for_width(words: Column, width: int) -> Column:
        offsets = range(1, width)
        return transform(
            words,
            lambda word, i: concat_ws(
                " ", word, *(get(words, i + offset) for offset in offsets)
            ),
        )

    return bind(
        _tokenize_text(),
        lambda words: concat(*(build_for_width(words, width) for width in widths)),
    )
