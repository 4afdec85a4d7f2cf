"""Row sampling and deduplication. Random draws hash the keys and a seed, so retries and repartitioning are safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskward.functions.sql import Sql, column, literal, struct
from riskward.operators.columns import aggregate, with_columns

SEED = 101
TEST_FRACTION = 0.33


def uniform(salt: str, keys: Sequence[Sql], seed: int = SEED) -> Sql:
    """Return a deterministic uniform value in (0, 1) for each key. Different salts give independent draws."""
    # xxhash64 skips nulls, so hash an explicit null flag for each key.
    hash_args = ", ".join(f"isnull({key}), {key}" for key in keys)
    return f"((shiftrightunsigned(xxhash64({literal(salt)}, {seed}, {hash_args}), 12) + 0.5D) / {2**52}D)"


def with_train_test_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, which is ``test`` for about ``test_fraction`` of the keys and ``train`` for the rest."""
    random_expr = uniform("split", [column(key)], seed)
    return with_columns(
        df, {"split": f"if({random_expr} < {literal(test_fraction)}, 'test', 'train')"}
    )


def sample_one_per_key(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Sample one row per key uniformly at random.

    Duplicates are counted first and the counts used as sampling weights, so both steps aggregate before the shuffle.
    """
    priority_expr = (
        f"-ln({uniform('row', [column(name) for name in df.columns], seed)}) / _copies"
    )
    counts_df = aggregate(df, df.columns, {"_copies": "count(*)"})
    sampled_df = aggregate(
        counts_df,
        [key],
        {"_row": f"min_by({_struct_excluding(df, [key])}, {priority_expr})"},
    )
    return sampled_df.selectExpr(column(key), "_row.*")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, count_col: str
) -> DataFrame:
    """Return the row with the lowest ``order_col`` in each group, with the group size in ``count_col``.

    Uses an aggregation rather than a window, so each task shuffles one row per group regardless of group size.
    """
    first_row_expr = f"min_by({_struct_excluding(df, group_cols)}, {column(order_col)})"
    grouped_df = aggregate(
        df, group_cols, {"_row": first_row_expr, count_col: "count(*)"}
    )
    return grouped_df.selectExpr("_row.*", *map(column, [*group_cols, count_col]))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming its rows are identical. Half the cost of ``dropDuplicates`` on wide rows."""
    return aggregate(
        df, [key], {"_row": f"first({_struct_excluding(df, [key])})"}
    ).selectExpr(column(key), "_row.*")


def _struct_excluding(df: DataFrame, names: Sequence[str]) -> Sql:
    return struct({name: column(name) for name in df.columns if name not in names})


def top_n_per_group(df: DataFrame, group_col: str, order_col: str, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the limit in each task before the shuffle."""
    row_number_expr = f"row_number() OVER (PARTITION BY {column(group_col)} ORDER BY {column(order_col)})"
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter(f"_place <= {n}")
        .drop("_place")
    )
