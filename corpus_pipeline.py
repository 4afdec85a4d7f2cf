"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets and resample.

Each stage takes a session, the output of the previous stage, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Stages preserve all columns except ``copy``, which mixing overwrites. Empty input
produces empty output, and null or empty text passes every filter. Long texts are not truncated; their cost is linear
in their length. Duplicate rows get the same filter decisions, and near-duplicate removal keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.llm.corpus import keep, read_corpus_table, read_documents, relay
from riskward.llm.decontamination import decontaminate
from riskward.llm.jaccard import JaccardJoin
from riskward.llm.mixing import repeat_documents, compute_source_sizes
from riskward.llm.queries import compute_production_rates
from riskward.llm.secret_scan import SecretScanner
from riskward.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labels in ``sf_dir``. Each row is scored on its own text."""
    return ToxicityModel.fit(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    ).reject(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Items shorter than five words only trigger a warning."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    return SecretScanner().redact(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its production weight. ``copy`` indexes the copies of a document."""
    return repeat_documents(docs, compute_production_rates(compute_source_sizes(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory.

    At most two copies of the corpus are stored at any time.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with relay(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
