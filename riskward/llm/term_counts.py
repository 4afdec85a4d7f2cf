"""Exact term counts per language and source, summed from the sparse vectors of a CountVectorizer per language.

A term is a sequence of ASCII letters and non-ASCII characters, with A to Z lowercased.

Vectorizers are fitted on summary rows (``is_digest``). A summary of many documents lists each term once per document
containing it, capped at the minimum document frequency, so it yields the same vocabulary from far fewer tokens.

A vectorizer's vocabulary is collected and broadcast, so its size is estimated first. A language whose vocabulary is
too large is hash-partitioned by term into shards (``shelf`` column), each with its own vectorizer. Terms are
filtered independently of each other, so sharding does not affect the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, split, unwrap_udt

from riskward.llm import tokens
from riskward.llm.corpus import keep
from riskward.llm.tokens import TokenizedTexts
from riskward.session import collect_with_limit
from riskward.sources import storage

MAX_LANGUAGES = 100_000
BLOCK_KEY = ["lang", "shelf", "block"]

_TERM_BYTE_MASK = bytes(bytes([byte]).isalpha() or byte > 127 for byte in range(256))
_NO_VOCABULARY_LIMIT = 2**31 - 1
_MAX_CONCURRENT_SHARDS = 4
# Memory overhead per vocabulary term, and the vocabulary bytes that each sampled term represents.
_BYTES_PER_TERM = 64
_BYTES_PER_PROBE = 8192
_ENTRIES_PER_BATCH = 1 << 20
_TERMS_PER_SUMMARY_ROW = 1024
_SHARDED_TERMS_SCHEMA = "shelf long, is_digest boolean, source string, terms string"
_VECTORS_SCHEMA = (
    "block long, source string, places array<int>, counts array<long>, total long"
)
_VOCABULARY_SCHEMA = "block long, terms array<string>"


@dataclass(frozen=True)
class TermCounts:
    """Vocabulary and count tables, split into blocks of a language's terms identified by ``BLOCK_KEY``.

    ``vocabulary`` holds each block's ``terms``. ``vectors`` holds a sparse vector for each ``source`` that uses any
    of them: indices into that list (``places``), the corresponding ``counts`` and their ``total``.
    """

    vocabulary: DataFrame
    vectors: DataFrame


def count_terms(
    texts: DataFrame,
    min_documents: int = 3,
    block_terms: int = 1 << 14,
    shard_bytes: int = 32 << 20,
) -> TermCounts:
    """Count terms found in at least ``min_documents`` documents of a language, in blocks of at most ``block_terms``.

    ``texts`` has one row per document, with non-null ``lang``, ``source`` and ``text``. The vocabularies held in
    memory at any one time are limited to roughly ``shard_bytes``.
    """
    spark = texts.sparkSession
    languages = [
        row.lang
        for row in collect_with_limit(
            texts.select("lang").distinct(), MAX_LANGUAGES, "The languages"
        )
    ]
    with storage.scratch_dir(spark) as temp_dir:

        def write_shards(shelves: list[int], name: str) -> DataFrame:
            shard_fn = partial(
                _shard_terms,
                shelves=dict(zip(languages, shelves)),
                min_documents=min_documents,
            )
            return storage.save_table(
                texts.mapInArrow(shard_fn, _SHARDED_TERMS_SCHEMA),
                f"{temp_dir}/{name}",
                ["shelf", "is_digest"],
            )

        sharded_df = write_shards([1] * len(languages), "by-language")
        vocabulary_sizes = _estimate_vocabulary_bytes(
            sharded_df.filter("is_digest"), len(languages), min_documents
        )
        shard_counts = [math.ceil(size / shard_bytes) for size in vocabulary_sizes]
        if sum(shard_counts) > len(languages):
            sharded_df = write_shards(shard_counts, "by-hash")
        shard_languages = [
            lang for lang, count in zip(languages, shard_counts) for _ in range(count)
        ]
        shard_ids = range(len(shard_languages))

        def count_shard(shard: int) -> None:
            term_counts = _vectorize(
                sharded_df.filter(col("shelf") == shard), min_documents, block_terms
            )
            for name, df in vars(term_counts).items():
                keyed_df = df.withColumns(
                    {"lang": lit(shard_languages[shard]), "shelf": lit(shard)}
                )
                keyed_df.write.parquet(f"{temp_dir}/{name}/{shard}")

        def read_shards(name: str, schema: str) -> DataFrame:
            paths = (f"{temp_dir}/{name}/{shard}" for shard in shard_ids)
            return keep(
                spark.read.schema(f"lang string, shelf int, {schema}").parquet(*paths)
            )

        max_workers = min(
            max(shard_bytes // max(vocabulary_sizes, default=1), 1),
            _MAX_CONCURRENT_SHARDS,
        )
        with ThreadPoolExecutor(max_workers) as pool:
            for future in [
                pool.submit(inheritable_thread_target(spark)(count_shard), shard)
                for shard in shard_ids
            ]:
                future.result()
        return TermCounts(
            read_shards("vocabulary", _VOCABULARY_SCHEMA),
            read_shards("vectors", _VECTORS_SCHEMA),
        )


def _vectorize(shard_df: DataFrame, min_documents: int, block_terms: int) -> TermCounts:
    """Count one shard's terms. The vocabulary is sorted by frequency, so terms are assigned to blocks round-robin."""
    spark = shard_df.sparkSession
    documents_df = shard_df.withColumn("terms", split("terms", " "))
    vectorizer = CountVectorizer(
        minDF=min_documents,
        vocabSize=_NO_VOCABULARY_LIMIT,
        inputCol="terms",
        outputCol="v",
    )
    model = vectorizer.fit(documents_df.filter("is_digest"))
    terms = model.vocabulary
    num_blocks = math.ceil(len(terms) / block_terms)
    # Send the terms through an RDD, since a query plan embedding them would be copied many times on the driver.
    blocks_rdd = spark.sparkContext.parallelize(
        [(block, " ".join(terms[block::num_blocks])) for block in range(num_blocks)], 1
    )
    vocabulary_df = spark.createDataFrame(
        blocks_rdd, "block long, terms string"
    ).withColumn("terms", split("terms", " "))

    sparse_df = model.transform(documents_df.filter("NOT is_digest")).withColumn(
        "v", unwrap_udt("v")
    )
    vectors_df = sparse_df.select("source", "v.indices", "v.values")
    partial_sums_df = vectors_df.mapInArrow(
        partial(_sum_document_vectors, blocks=num_blocks, width=block_terms),
        _VECTORS_SCHEMA,
    )
    return TermCounts(
        vocabulary_df,
        partial_sums_df.groupBy("block", "source").applyInArrow(
            _merge_partial_sums, _VECTORS_SCHEMA
        ),
    )


def _sum_document_vectors(
    batches: Iterator[pa.RecordBatch], blocks: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Sum each batch's vectors by source. Spark's Summarizer would densify them and introduce rounding errors."""
    for batch in batches:
        chunk_ids = np.cumsum(batch["indices"].value_lengths()) // _ENTRIES_PER_BATCH
        for chunk in (
            batch[start:end] for start, end in pairwise(tokens.run_bounds(chunk_ids))
        ):
            sources = chunk["source"].dictionary_encode()
            indices, bounds = tokens.from_list_array(chunk["indices"])
            source_idx = sources.indices.to_numpy().astype(np.int64)[
                tokens.bounds_to_row_indices(bounds)
            ]
            keys = (source_idx * blocks + indices % blocks) * width + indices // blocks
            keys, counts = _sum_by_key(
                keys, tokens.from_list_array(chunk["values"])[0].astype(np.int64)
            )
            bounds = tokens.run_bounds(keys // width)
            source_idx, block = np.divmod(keys[bounds[:-1]] // width, blocks)
            yield _build_vector_batch(
                block, sources.dictionary.take(source_idx), keys % width, counts, bounds
            )


def _merge_partial_sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 0), np.int64)
    for batch in parts:
        totals = _sum_by_key(
            *np.hstack(
                [
                    totals,
                    [
                        tokens.from_list_array(batch[name])[0]
                        for name in ("places", "counts")
                    ],
                ]
            )
        )
    yield _build_vector_batch(
        batch["block"][:1], batch["source"][:1], *totals, np.array([0, len(totals[0])])
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    bounds = tokens.run_bounds(keys[order])
    return keys[order[bounds[:-1]]], tokens.sums(values[order], bounds)


def _build_vector_batch(
    block: np.ndarray | pa.Array,
    source: pa.Array,
    indices: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    list_columns = {
        "places": tokens.to_list_array(indices.astype(np.int32), bounds),
        "counts": tokens.to_list_array(counts, bounds),
    }
    return pa.record_batch(
        {
            "block": block,
            "source": source,
            **list_columns,
            "total": tokens.sums(counts, bounds),
        }
    )


def _estimate_vocabulary_bytes(
    summaries_df: DataFrame, shelves: int, min_documents: int
) -> list[int]:
    """Estimate each shard's vocabulary bytes by size-weighted hash sampling, to about 2% for a full shard."""
    size_expr = f"octet_length(term) + {_BYTES_PER_TERM}"
    terms_df = summaries_df.selectExpr("shelf", "explode(split(terms, ' ')) AS term")
    sampled_df = (
        terms_df.filter(f"pmod(xxhash64(term), {_BYTES_PER_PROBE}) < {size_expr}")
        .groupBy("shelf", "term")
        .count()
    )
    frequent_df = sampled_df.filter(col("count") >= min_documents)
    sizes = dict(
        frequent_df.groupBy("shelf")
        .agg(expr(f"sum(greatest({size_expr}, {_BYTES_PER_PROBE}))"))
        .collect()
    )
    return [sizes.get(shard, 1) for shard in range(shelves)]


def _shard_terms(
    batches: Iterator[pa.RecordBatch], shelves: dict[str, int], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row of space-separated terms per document and shard, along with summaries of those rows."""
    languages = pa.array(list(shelves), pa.string())
    shard_counts = np.array(list(shelves.values()), np.int64)
    frequency_tables = []
    for batch in tokens.slice_batches(batches):
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]), _TERM_BYTE_MASK)
        language_idx = pc.index_in(batch["lang"], languages).to_numpy()
        text_idx = tokens.bounds_to_row_indices(words.bounds)
        order = np.arange(len(words.starts))
        shard_ids = tokens.counts_to_bounds(shard_counts)[language_idx][text_idx]
        if shard_counts[language_idx].max() > 1:
            shard_ids += (
                words.hashes().astype(np.uint32) % shard_counts[language_idx][text_idx]
            )
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(shard_counts.sum())), kind="stable"
            )
        # View the buffer as a string array in which terms and separators alternate.
        offsets = np.append(
            np.column_stack([words.starts, words.ends]), len(words.data)
        )
        strings = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(words.data)
        )
        terms = strings.take(2 * order).cast(pa.string())
        bounds = tokens.run_bounds(text_idx[order], shard_ids[order])
        group_starts = order[bounds[:-1]]
        yield _build_shard_batch(
            shard_ids[group_starts],
            batch["source"].take(text_idx[group_starts]),
            terms,
            bounds,
        )

        frequency_tables.append(
            _count_document_frequencies(shard_ids[group_starts], terms, bounds)
        )
        if sum(map(len, frequency_tables)) >= _ENTRIES_PER_BATCH:
            yield from _summarize_frequencies(frequency_tables, min_documents)
            frequency_tables = []
    if frequency_tables:
        yield from _summarize_frequencies(frequency_tables, min_documents)


def _count_document_frequencies(
    shard_ids: np.ndarray, terms: pa.Array, bounds: np.ndarray
) -> pa.Table:
    """Count the rows containing each term, per shard."""
    encoded = terms.dictionary_encode()
    row_term_pairs = np.sort(
        tokens.bounds_to_row_indices(bounds) << 32 | encoded.indices.to_numpy()
    )
    distinct_pairs = row_term_pairs[tokens.run_bounds(row_term_pairs)[:-1]]
    keys, row_counts = np.unique(
        shard_ids[distinct_pairs >> 32] << 32 | distinct_pairs.astype(np.int32),
        return_counts=True,
    )
    return pa.table(
        {
            "shelf": keys >> 32,
            "term": encoded.dictionary.take(keys.astype(np.int32)),
            "rows": row_counts,
        }
    )


def _summarize_frequencies(
    frequency_tables: list[pa.Table], min_documents: int
) -> Iterator[pa.RecordBatch]:
    grouped = pa.concat_tables(frequency_tables).group_by(
        ["shelf", "term"], use_threads=False
    )
    totals = grouped.aggregate([("rows", "sum")]).sort_by("shelf")
    for times_emitted in range(min_documents):
        remaining = totals.filter(pc.field("rows_sum") > times_emitted)
        shard_ids = remaining["shelf"].to_numpy()
        bounds = tokens.run_bounds(
            shard_ids, np.arange(len(remaining)) // _TERMS_PER_SUMMARY_ROW
        )
        yield _build_shard_batch(
            shard_ids[bounds[:-1]],
            pa.nulls(len(bounds) - 1, pa.string()),
            remaining["term"].combine_chunks(),
            bounds,
        )


def _build_shard_batch(
    shard_ids: np.ndarray, source: pa.Array, terms: pa.Array, bounds: np.ndarray
) -> pa.RecordBatch:
    joined = pc.binary_join(tokens.to_list_array(terms, bounds), " ")
    return pa.record_batch(
        {
            "shelf": shard_ids,
            "is_digest": source.is_null(),
            "source": source,
            "terms": joined,
        }
    )
