"""Text scoring with a neural language model whose vocabulary covers the whole training corpus.

The network predicts symbols: the end token, each of the most frequent words, and a suffix class for any other word.
Within a symbol, a word's probability is proportional to its count plus one. Each suffix class reserves one
pseudo-count for unseen words, so probabilities sum to one. Every task holds a copy of the network, so the number of
words with their own embedding is configurable. The counts stay in a sharded table that grows with the corpus.

Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Words are identified by
64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    log10,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from riskward.llm import tokens
from riskward.llm.bilinear import LogBilinearNetwork, AdagradTrainer
from riskward.llm.corpus import select_id_and_text, keep
from riskward.llm.tokens import TokenizedTexts
from riskward.llm.weight_join import PARTIAL_SUMS_SCHEMA, WeightTable
from riskward.operators.sampling import SEED

# Key of the end token, which also pads the context before the first word.
_END_TOKEN = 0
_NUM_SUFFIXES = 255
_LEARNING_RATE = 0.2
_MIN_REPLICAS = 4
_TOKENS_PER_REPLICA = 2_500_000
_WEIGHTS_PER_CHUNK = 1 << 16
# Weight updates are summed in fixed point so that their mean does not depend on arrival order.
_FIXED_POINT_UNIT = 2.0**-20


@dataclass(frozen=True)
class SymbolTable:
    """The network's vocabulary: the end token, frequent ``words``, frequent suffixes (``endings``) and a catch-all.

    ``numbers`` maps the symbols, in that order, to ids assigned by descending mass. A symbol's mass is the sum of its
    words' add-one counts, including the pseudo-count for unseen words. ``masses`` is indexed by symbol id.
    """

    words: np.ndarray
    endings: np.ndarray
    numbers: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, max_words: int) -> SymbolTable:
        smoothed_counts = counts.where(col("key") != _END_TOKEN).withColumn(
            "mass", col("uses") + 1
        )
        # Words seen once are too rare to embed. Leaving them to their suffix class trains it to model unseen words.
        top_words = (
            smoothed_counts.where("uses > 1")
            .orderBy(desc("mass"), "key")
            .limit(max_words)
            .toArrow()
        )
        by_suffix = (
            smoothed_counts.groupBy("ending").agg(F.sum("mass").alias("mass")).toArrow()
        )
        total_mass, top_word_mass = (
            np.bincount(table["ending"], table["mass"], 1 << 16)
            for table in (by_suffix, top_words)
        )
        rare_mass = total_mass - top_word_mass
        suffixes = np.argsort(-rare_mass, kind="stable")[
            : min(_NUM_SUFFIXES, np.count_nonzero(rare_mass))
        ]
        end_token_count = sum(
            row.uses for row in counts.where(col("key") == _END_TOKEN).collect()
        )
        masses = np.concatenate(
            [
                [end_token_count + 1],
                top_words["mass"],
                rare_mass[suffixes] + 1,
                [rare_mass.sum() - rare_mass[suffixes].sum() + 1],
            ]
        )
        order = np.argsort(-masses, kind="stable")
        return cls(
            top_words["key"].to_numpy(),
            suffixes,
            np.argsort(order).astype(np.int32),
            masses[order],
        )

    @cached_property
    def _word_index(self) -> pd.Index:
        return pd.Index(self.words)

    def events(
        self, words: TokenizedTexts, keys: np.ndarray, context_size: int
    ) -> np.ndarray:
        """Return one n-gram per token: the ids of the ``context_size`` preceding symbols, followed by its own."""
        symbols = self._word_index.get_indexer(keys) + 1
        rare_positions = np.flatnonzero(symbols == 0)
        suffix_indices = pd.Index(self.endings).get_indexer(
            _encode_suffixes(words)[rare_positions]
        )
        symbols[rare_positions] = (
            1 + len(self.words) + suffix_indices % (len(self.endings) + 1)
        )
        padded_ids = self.numbers[
            tokens.pad_rows(symbols, words.bounds, context_size, _END_TOKEN, _END_TOKEN)
        ]
        window_starts = tokens.concat_ranges(
            tokens.counts_to_bounds(words.counts + context_size + 1)[:-1],
            words.counts + 1,
        )
        return np.lib.stride_tricks.sliding_window_view(padded_ids, context_size + 1)[
            window_starts
        ]


@dataclass(frozen=True)
class LanguageModel:
    symbols: SymbolTable
    network: LogBilinearNetwork
    weights: np.ndarray
    log_counts: WeightTable
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_words: int = 50_000,
        context_size: int = 4,
        embedding_dim: int = 16,
        rounds: int = 6,
        seed: int = SEED,
    ) -> LanguageModel:
        """Count all tokens in ``docs`` and train the network for one epoch, including duplicate rows.

        Each document is hashed to one of the ``rounds`` and to a replica within it. A round's replicas start from
        the same weights, and their updates are averaged. The result does not depend on input partitioning. Each
        text, however long, is trained on and scored by one task, which needs about 100 times its size in memory.
        """
        texts = select_id_and_text(docs)
        partial_counts = texts.mapInArrow(
            _count_tokens, "key long, ending int, uses long"
        )
        counts = keep(
            partial_counts.groupBy("key").agg(
                F.min("ending").alias("ending"), F.sum("uses").alias("uses")
            )
        )
        train_tokens, distinct_tokens = counts.agg(
            zeroifnull(F.sum("uses")), count("*")
        ).first()
        symbols = SymbolTable.of(counts, max_words)
        network = LogBilinearNetwork(
            symbols.masses / symbols.masses.sum(), context_size, embedding_dim
        )

        num_replicas = max(
            math.ceil(train_tokens / rounds / _TOKENS_PER_REPLICA), _MIN_REPLICAS
        )
        hashed_texts = texts.select(
            "text", xxhash64("doc_id", "text", lit(seed)).alias("draw")
        )
        replica_id = pmod(shiftright("draw", 32), lit(num_replicas)).cast("int")
        weights = network.initial(np.random.default_rng(seed))
        for round_index in range(rounds):
            round_texts = hashed_texts.where(
                pmod("draw", lit(rounds)) == round_index
            ).repartitionById(num_replicas, replica_id)
            learning_rate = _LEARNING_RATE * (1 - round_index / rounds)
            weights += _average_replica_updates(
                round_texts.sortWithinPartitions("draw"),
                symbols,
                network,
                weights,
                learning_rate,
                (seed, round_index),
            )
        log_counts = WeightTable.of(counts.withColumn("weight", log10(col("uses") + 1)))
        return cls(symbols, network, weights, log_counts, train_tokens, distinct_tokens)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two scores for every row, regardless of its id.

        ``n_known`` counts the tokens seen in training. ``score`` is the text's log10 probability, and ``base_score``
        is the same under an add-one smoothed unigram baseline. An empty text is scored as a single end token.
        """
        symbols = self.symbols
        network = self.network
        weights = self.weights
        summaries = self.log_counts.summaries

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in tokens.slice_batches(batches):
                words, keys = _tokenise(batch)
                ngrams = symbols.events(words, keys, network.context)
                log_probs = network.log_probabilities(weights, ngrams)
                bounds = tokens.counts_to_bounds(words.counts + 1)
                log_prob_per_mass = tokens.sums(
                    log_probs - np.log(symbols.masses)[ngrams[:, -1]], bounds
                ) / math.log(10)
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "per_mass": log_prob_per_mass,
                }
                yield pa.record_batch(
                    columns
                    | summaries.look_up(
                        tokens.pad_rows(keys, words.bounds, 0, _END_TOKEN, _END_TOKEN),
                        bounds,
                    )
                )

        partial_sums = select_id_and_text(docs).mapInArrow(
            score_batches,
            f"doc_id long, n_tokens long, per_mass double, {PARTIAL_SUMS_SCHEMA}",
        )
        log_normaliser = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return self.log_counts.complete(partial_sums).select(
            "doc_id",
            "n_tokens",
            col("found").alias("n_known"),
            (col("total") - col("n_tokens") * log_normaliser).alias("base_score"),
            (col("total") + col("per_mass")).alias("score"),
        )


def _tokenise(batch: pa.RecordBatch) -> tuple[TokenizedTexts, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
    return words, words.hashes().view(np.int64)


def _encode_suffixes(words: TokenizedTexts) -> np.ndarray:
    """Encode the last two bytes of each word as an integer below 65,536."""
    penultimate_bytes = words.data[words.ends - 2] * (words.ends - words.starts > 1)
    return penultimate_bytes.astype(np.int32) << 8 | words.data[words.ends - 1]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        partial_counts = [
            (np.array([_END_TOKEN]), np.zeros(1, np.int32), np.array([len(batch)]))
        ]
        for words, keys in map(_tokenise, tokens.slice_batches([batch])):
            partial_counts.append(_merge_counts(keys, _encode_suffixes(words), None))
        yield pa.record_batch(
            list(_merge_counts(*map(np.concatenate, zip(*partial_counts)))),
            ["key", "ending", "uses"],
        )


def _merge_counts(
    keys: np.ndarray, suffixes: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    codes, unique_keys = pd.factorize(keys)
    key_suffixes = np.empty(len(unique_keys), np.int32)
    key_suffixes[codes] = suffixes
    return unique_keys, key_suffixes, np.bincount(codes, counts).astype(np.int64)


def _average_replica_updates(
    texts: DataFrame,
    symbols: SymbolTable,
    network: LogBilinearNetwork,
    initial_weights: np.ndarray,
    learning_rate: float,
    seeds: tuple[int, ...],
) -> np.ndarray:
    """Train one replica per partition and average each weight's update over the replicas that changed it."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = AdagradTrainer(
            network,
            initial_weights,
            learning_rate,
            np.random.default_rng([*seeds, TaskContext.get().partitionId()]),
        )
        for batch in tokens.slice_batches(batches):
            trainer.learn(symbols.events(*_tokenise(batch), network.context))
        updates = np.rint(
            (trainer.weights - initial_weights).ravel() / _FIXED_POINT_UNIT
        ).astype(np.int32)
        chunks = np.split(
            updates, range(_WEIGHTS_PER_CHUNK, len(updates), _WEIGHTS_PER_CHUNK)
        )
        yield pa.record_batch(
            {
                "piece": np.arange(len(chunks)),
                "changes": [chunk.tobytes() for chunk in chunks],
            }
        )

    def average_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = nonzero_counts = 0
        for batch in batches:
            updates = np.frombuffer(
                b"".join(batch["changes"].to_pylist()), np.int32
            ).reshape(len(batch), -1)
            total = total + updates.sum(axis=0, dtype=np.int64)
            nonzero_counts = nonzero_counts + np.count_nonzero(updates, axis=0)
        means = (total * _FIXED_POINT_UNIT / np.maximum(nonzero_counts, 1)).astype(
            np.float32
        )
        yield pa.record_batch(
            {"piece": batch["piece"][:1], "changes": [means.tobytes()]}
        )

    replica_updates = texts.select("text").mapInArrow(
        train_replica, "piece long, changes binary"
    )
    mean_updates = (
        replica_updates.groupBy("piece")
        .applyInArrow(average_chunk, replica_updates.schema)
        .toArrow()
        .sort_by("piece")
    )
    if not len(mean_updates):
        return np.zeros_like(initial_weights)
    return np.frombuffer(
        b"".join(mean_updates["changes"].to_pylist()), np.float32
    ).reshape(initial_weights.shape)
