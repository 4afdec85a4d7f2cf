"""Mix sources to target weights by upsampling and downsampling their documents. Runs without Python on executors.

Tokens are summed per source and token targets are derived from the weights. A source's sampling rate is its target
divided by its size. Texts are only shuffled if there are too many sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
)

from riskward.llm.corpus import keep, unique_column_name, text_or_empty, words
from riskward.operators.ranks import with_row_numbers
from riskward.operators.sampling import SEED, uniform
from riskward.session import broadcast_if_small


def word_count() -> Column:
    return F.size(words(text_or_empty())).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (the word count by default) per ``source`` as ``source_size``. Null sources form their own group."""
    return keep(
        docs.groupBy("source").agg(
            F.sum(word_count() if size is None else size).alias("source_size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    ordered = sizes.select("source").orderBy(asc_nulls_last("source"))
    numbered = with_row_numbers(
        keep(ordered.withColumn("place", monotonically_increasing_id())),
        "place",
        "number",
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("number") - 1) % len(weights)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def compute_source_rates(
    sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_rate: float
) -> DataFrame:
    """Add each source's ``weight``, token ``target`` and sampling ``rate`` to the output of ``compute_source_sizes``.

    A token budget of ``budget_ratio`` times the corpus size is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until none exceeds its cap. If every source
    is capped, the mix falls short of the budget. Sources without a positive weight or without tokens get rate 0.
    Duplicate entries for a source in ``weights`` are summed.
    """
    summed_weights = weights.groupBy(col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    sources = keep(
        sizes.select("source", "source_size")
        .join(summed_weights, col("source").eqNullSafe(col("listed")), "left")
        .select(
            "source",
            "source_size",
            greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
        )
    )
    token_cap = col("source_size") * float(max_rate)
    target = least(
        token_cap,
        col("weight") * _solve_tokens_per_weight(sources, budget_ratio, token_cap),
    )
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def _solve_tokens_per_weight(
    sources: DataFrame, budget_ratio: float, token_cap: Column
) -> float:
    """Find the tokens per unit of weight for uncapped sources by water-filling. The estimate never decreases."""
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap < col("weight") * tokens_per_weight
        remaining_budget = F.sum("source_size") * float(budget_ratio) - F.sum(
            when(is_capped, token_cap).otherwise(0.0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate


def with_rates(docs: DataFrame, rates: DataFrame, output_col: str) -> DataFrame:
    """Join each document to its source's row in ``rates``, added as the struct column ``output_col``."""
    rate_structs = broadcast_if_small(rates.select(struct("*").alias(output_col)))
    return docs.drop(output_col).join(
        rate_structs, col("source").eqNullSafe(col(output_col)["source"])
    )


def repeat_documents(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability equal to the rate's fractional part.

    All columns are kept, and ``copy`` (replacing any column of that name) numbers the copies from 1. Sampling hashes
    ``seed`` and ``doc_id``, so it is deterministic across reruns and retries, and rows with the same or a null id
    get the same random value. Input rows are not deduplicated. Sources missing from ``rates`` are dropped.
    """
    rates_col = unique_column_name(docs, "mix")
    rate = col(rates_col)["rate"]
    has_extra_copy = expr(uniform("mix", ["doc_id"], seed)) < rate - floor(rate)
    num_copies = (floor(rate) + has_extra_copy.cast("int")).cast("int")
    copy_numbers = when(num_copies > 0, sequence(lit(1), num_copies))
    return (
        with_rates(docs, rates, rates_col)
        .withColumn("copy", explode(copy_numbers))
        .drop(rates_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_rate: float = 4.0,
    seed: int = SEED,
) -> DataFrame:
    """Resample ``docs`` to match ``weights``, a table of ``source`` and ``weight``.

    Runs ``compute_source_rates`` followed by ``repeat_documents``.
    """
    return repeat_documents(
        docs,
        compute_source_rates(
            compute_source_sizes(docs), weights, budget_ratio, max_rate
        ),
        seed,
    )
