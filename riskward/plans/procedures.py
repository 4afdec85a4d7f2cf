"""Jobs that clean and embed the free-text descriptions of planned procedures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.text import clean_procedure, clean_procedure_minimal, words
from riskward.operators.columns import with_columns, create_single_column_df, project
from riskward.operators.embedding import UNKNOWN_TOKEN, WordVectors, word_usage
from riskward.sources.storage import new_temp_path, save_table
from riskward.sources.tables import Inputs, read_table


def _load_cleaned_procedures(
    spark: SparkSession, inputs: Inputs, key_column: str
) -> DataFrame:
    feed_df = read_table(spark, inputs, "live_feed", spread=True)
    return project(
        feed_df, [key_column], {"cleaned": clean_procedure("procedure_text")}
    )


def procedure_text_clean(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Strip IDs, rooms, laterality and short words from each description ("NA" if none remain) and count its words."""
    output_exprs = {
        "cleaned": "if(cleaned = '', 'NA', cleaned)",
        "words": f"array_size({words('cleaned')})",
    }
    return project(
        _load_cleaned_procedures(spark, inputs, "feed_id"), ["feed_id"], output_exprs
    )


def procedure_text_light_clean(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply minimal cleaning to each description, keeping short words and IDs."""
    feed_df = read_table(spark, inputs, "live_feed", spread=True)
    return project(
        feed_df, ["feed_id"], {"cleaned": clean_procedure_minimal("procedure_text")}
    )


def procedure_embedding(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Embed each cleaned description as the sum of its word vectors."""
    word_vectors = WordVectors.of(read_table(spark, inputs, "word_vectors"))
    return word_vectors.embed(
        _load_cleaned_procedures(spark, inputs, "feed_id"), "cleaned"
    )


def vocabulary_usage(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Count the words used in the descriptions and flag whether each has a word vector.

    Writes ``usage`` and ``word_vectors``, a vocabulary pruned to the words in use that yields the same embeddings.
    """
    out_dir = out_dir or new_temp_path(spark, "vocabulary")
    vectors_df = read_table(spark, inputs, "word_vectors")
    word_counts_df = word_usage(
        _load_cleaned_procedures(spark, inputs, "csn"), "cleaned", "csn"
    )
    joined_df = word_counts_df.join(
        vectors_df.selectExpr("token AS word", "true AS known"), "word", "left"
    )
    usage_df = save_table(
        with_columns(joined_df, {"known": "known IS NOT NULL"}), f"{out_dir}/usage"
    )
    used_tokens_df = (
        usage_df.filter("known")
        .selectExpr("word AS token")
        .union(create_single_column_df(spark, "token", [UNKNOWN_TOKEN]))
    )
    vectors_df.join(used_tokens_df, "token", "left_semi").write.parquet(
        f"{out_dir}/word_vectors"
    )
    return usage_df
