"""Helpers for building small test corpora from synthetic, syllable-based text."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñ".split()

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    key row count size copy rate weight target value item doc words variant part start score label draw tree spans
    masked total found component_id n_words threshold shingles id first lot bucket mix
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "no\xa0break\u2003space\x1f \x00 😀 İß",
    "...!?",
]


def make_random_text(
    seed: int, length: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"x{seed}x{edit}"], [], [words[pos], "more"]]
        )
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0d]+", text.encode().lower().decode() if lower else text
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text``, any extra columns and the conflicting columns."""
    docs = make_df(
        spark,
        "doc_id long, text string" + (extra_columns and f", {extra_columns}"),
        rows,
    )
    return docs.repartition(3).withColumns(
        {name: lit("kept") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def assert_gradients_match(
    loss: Callable[[], float], parameters: dict, gradients: dict
) -> None:
    """Assert that the largest-magnitude entries of each gradient match finite differences."""
    for name, gradient in gradients.items():
        for index in np.argsort(-np.abs(gradient), axis=None)[:40]:
            base_loss = loss()
            parameters[name].flat[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-5
            ), name
            parameters[name].flat[index] -= 1e-7
