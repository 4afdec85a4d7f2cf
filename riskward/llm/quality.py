"""A perplexity-based quality filter using an interpolated modified Kneser-Ney model trained on trusted text.

The model (Chen and Goodman, 1999) is estimated in Spark and stored as a sharded table. Its recursion

    p(w | h) = discounted(h w) + backoff(h) * p(w | h without its first word)

becomes a sum in log space: each seen context adds its log backoff weight, and each seen n-gram adds its log gain
over backing off. A document's log-probability is therefore a sum of one weight per n-gram, and a single join scores
all orders at once.

Text is split on ASCII whitespace without normalisation, and words are identified by 64-bit hashes. Each document is
one sequence terminated by an end token. All out-of-vocabulary words are treated as a single unknown word.

A model overestimates the likelihood of its own training texts. To avoid this leakage, texts can be assigned to
several folds by a hash of their words. Each fold has its own model in the same tables, and each text is scored by
the next fold's model. Only the discounts are shared across folds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, get, least, lit, log, when

from riskward.llm import tokens
from riskward.llm.corpus import select_id_and_text, keep, scratch, text_or_empty
from riskward.llm.tokens import TokenizedTexts
from riskward.llm.weight_join import PARTIAL_SUMS_SCHEMA, WeightTable
from riskward.operators.columns import aggregate
from riskward.operators.ranks import quantiles
from riskward.session import broadcast_if_small

_START, _END = 1, 2
# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Sum the discounts as decimals so that the result does not depend on summation order.
_CONTEXT_AGGREGATES = {
    "all": "sum(n)",
    "backoff": "double(sum(CAST(discount AS decimal(18, 15)))) / sum(n)",
    "met": "sum(uses)",
    "uniform": "1 / (count(*) + 1)",
}


@dataclass(frozen=True)
class KneserNeyModel:
    order: int
    unseen_word: tuple[float, ...]
    weights: WeightTable

    @classmethod
    def fit(
        cls,
        trusted_docs: DataFrame,
        order: int = 3,
        max_hot_keys: int = 1 << 19,
        folds: int = 1,
    ) -> KneserNeyModel:
        """Fit the model on the ``text`` column of ``trusted_docs``. An empty fold gives every text perplexity 1."""
        key_columns = [
            f"{role}_{n}" for n in range(1, order + 1) for role in ("gram", "context")
        ]

        def extract_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in tokens.slice_batches(batches):
                ngram_keys, bounds, fold_ids = _build_ngram_keys(
                    batch["text"], order, folds, shift=0
                )
                target_positions = tokens.concat_ranges(
                    bounds[:-1] + 1, np.diff(bounds) - 1
                )
                context_keys = [
                    np.repeat(fold_ids, np.diff(bounds) - 1),
                    *ngram_keys[target_positions - 1, :-1].T,
                ]
                yield pa.record_batch(
                    [
                        key
                        for pair in zip(ngram_keys[target_positions].T, context_keys)
                        for key in pair
                    ],
                    key_columns,
                )

        ngrams = trusted_docs.select(text_or_empty().alias("text")).mapInArrow(
            extract_ngrams, ", ".join(f"{name} long" for name in key_columns)
        )
        with scratch(trusted_docs.sparkSession) as store:
            # The highest order uses raw counts. Each lower order uses continuation counts from the order above.
            counts_by_order, higher_order = [], ngrams.withColumn("uses", lit(1))
            for n in range(order, 0, -1):
                higher_order = store(
                    higher_order.groupBy(key_columns[: 2 * n]).agg(
                        count("*").alias("n"), F.sum("uses").alias("uses")
                    )
                )
                counts_by_order.insert(0, higher_order)

            oov_log_probs, weight_terms, lower_order = {}, [], None
            for n, counts in enumerate(counts_by_order, 1):
                counts = counts.withColumns(
                    {
                        "discount": _estimate_discounts(counts),
                        "context": col(f"context_{n}"),
                    }
                )
                contexts = store(aggregate(counts, ["context"], _CONTEXT_AGGREGATES))
                counts = counts.join(
                    broadcast_if_small(contexts.drop("met")), "context"
                )
                if lower_order is None:
                    oov_log_probs = {
                        row.context: math.log(row.backoff * row.uniform)
                        for row in contexts.collect()
                    }
                    counts = counts.withColumn("lower", col("uniform"))
                else:
                    counts = counts.join(
                        lower_order.select("key", "p").toDF(f"gram_{n - 1}", "lower"),
                        f"gram_{n - 1}",
                    )
                backoff_prob = col("backoff") * col("lower")
                prob = (col("n") - col("discount")) / col("all") + backoff_prob
                # Singleton words recur far more often than singleton phrases, so add one to the unigram frequencies
                # used to rank hot keys.
                frequency = col("uses") + int(n == 1)
                estimates = {
                    "key": col(f"gram_{n}"),
                    "p": prob,
                    "weight": log(prob / backoff_prob),
                    "uses": frequency,
                }
                lower_order = store(counts.withColumns(estimates).select(*estimates))
                weight_terms += [
                    lower_order.drop("p"),
                    contexts.select("context", log("backoff"), "met"),
                ]

            terms_by_key = reduce(DataFrame.union, weight_terms).groupBy("key")
            weights = keep(
                terms_by_key.agg(
                    F.sum("weight").alias("weight"), F.max("uses").alias("uses")
                )
            )
        oov_by_fold = tuple(oov_log_probs.get(fold, 0.0) for fold in range(folds))
        return cls(order, oov_by_fold, WeightTable.of(weights, max_hot_keys))

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for every row.

        Perplexity is null for a text without words. Long texts are scored in full, at a cost linear in their length.
        """
        order = self.order
        oov_log_probs = np.array(self.unseen_word)
        summaries = self.weights.summaries

        def look_up_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in tokens.slice_batches(batches):
                ngram_keys, bounds, fold_ids = _build_ngram_keys(
                    batch["text"], order, len(oov_log_probs), shift=1
                )
                columns = {
                    "doc_id": batch["doc_id"],
                    "lang": batch["lang"],
                    "n_words": np.diff(bounds) - 2,
                }
                columns["unseen"] = oov_log_probs[fold_ids]
                yield pa.record_batch(
                    columns | summaries.look_up(ngram_keys.ravel(), bounds * order)
                )

        texts = select_id_and_text(docs, col("lang").cast("string"))
        partial_sums = texts.mapInArrow(
            look_up_weights,
            f"doc_id long, lang string, n_words long, unseen double, {PARTIAL_SUMS_SCHEMA}",
        )
        perplexity = when(
            col("n_words") > 0,
            exp(-col("total") / (col("n_words") + 1) - col("unseen")),
        )
        return self.weights.complete(partial_sums).select(
            "doc_id", "lang", "n_words", perplexity.alias("perplexity")
        )

    def classify(self, docs: DataFrame, keep_percent: int = 90) -> DataFrame:
        """Return the output of ``perplexities`` with a per-language ``threshold`` and a ``keep`` flag.

        The threshold is the exact, interpolated percentile over the language's rows; null is its own language.
        Rows at the threshold are kept, so ties are never split. Texts without words are not kept.
        """
        scored = self.perplexities(docs)
        thresholds = keep(
            quantiles(scored, ["lang"], "perplexity", [keep_percent]).select(
                "lang", "quantile"
            )
        )
        thresholds = broadcast_if_small(thresholds.toDF("language", "threshold"))
        with_thresholds = scored.join(
            thresholds, col("lang").eqNullSafe(col("language")), "left"
        ).drop("language")
        return with_thresholds.withColumn(
            "keep", coalesce(col("perplexity") <= col("threshold"), lit(False))
        )


def _build_ngram_keys(
    texts: pa.Array, order: int, folds: int, shift: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram keys, each text's row bounds and each text's fold id.

    There is one row per token, including the start and end tokens, holding the keys of the n-grams that end there,
    shortest first. The keys are salted with the returned fold id, which is the text's own fold offset by ``shift``.
    """
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    fold_ids = (
        tokens.sums(hashes, words.bounds).view(np.int64) % folds + shift
    ) % folds
    padded_hashes = tokens.pad_rows(hashes, words.bounds, order, _START, _END)
    end_positions = tokens.concat_ranges(
        tokens.counts_to_bounds(words.counts + order + 1)[:-1] + order - 1,
        words.counts + 2,
    )
    keys = [
        tokens.hash_windows(padded_hashes, n)[end_positions - n + 1]
        for n in range(1, order + 1)
    ]
    salts = np.repeat(tokens.mix64(fold_ids.view(np.uint64)), words.counts + 2)
    return (
        (np.column_stack(keys) ^ salts[:, None]).view(np.int64),
        tokens.counts_to_bounds(words.counts + 2),
        fold_ids,
    )


def _estimate_discounts(ngram_counts: DataFrame) -> Column:
    """Estimate an order's three discounts from its counts of counts (1 to 4), and return each n-gram's discount."""
    counts_of_counts = dict(
        ngram_counts.filter("n <= 4").groupBy("n").count().collect()
    )
    discounts = _FALLBACK_DISCOUNTS
    if len(counts_of_counts) == 4:
        scale = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
        estimated = [
            n - (n + 1) * scale * counts_of_counts[n + 1] / counts_of_counts[n]
            for n in (1, 2, 3)
        ]
        discounts = estimated if min(estimated) > 0 else discounts
    return get(lit(list(discounts)), least("n", lit(3)).cast("int") - 1)
