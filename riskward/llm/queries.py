"""Queries that run each corpus operator on a directory of tables, using the production corpus settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Where an operator's output is large, the
query returns counts and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from riskward.llm import mixing
from riskward.llm.corpus import (
    assign_fold,
    keep,
    sample_labelled_documents,
    read_corpus_table,
    read_documents,
    words,
)
from riskward.llm.decontamination import find_contamination
from riskward.llm.divergence import audit_sources
from riskward.llm.fingerprints import fingerprint
from riskward.llm.jaccard import JaccardJoin
from riskward.llm.language_id import LanguageIdentifier
from riskward.llm.lm_scoring import LanguageModel
from riskward.llm.quality import KneserNeyModel
from riskward.llm.secret_scan import PATTERN_RULES, SecretScanner
from riskward.llm.substrings import remove_repeated_passages
from riskward.llm.suffix_dedup import remove_repeated_bytes
from riskward.llm.toxicity import THRESHOLD, ToxicityModel
from riskward.llm.whitening import QuantizationGrid, WhiteningModel, identity_error

MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_RATE = 2.0
MAX_TRUSTED_BYTES = 8 << 20
EMBEDDING_GRID = QuantizationGrid(scale=1024, offset=100_000)


def compute_production_rates(sizes: DataFrame) -> DataFrame:
    """Compute per-source sampling rates with cyclic weights 3, 1, 2, a budget of 150% of the corpus and a 2x cap."""
    return mixing.compute_source_rates(
        sizes, mixing.assign_cyclic_weights(sizes, MIX_WEIGHTS), MIX_SHARE, MIX_MAX_RATE
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count (``size``), its source's size and ``target``, and words sampled (``taken``)."""
    doc_sizes = keep(
        read_documents(spark, sf_dir).select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )
    rates = compute_production_rates(
        mixing.compute_source_sizes(doc_sizes, col("size"))
    )
    # Union in every input row as copy 0, so that unsampled and duplicate rows also appear in the report.
    copies = mixing.repeat_documents(doc_sizes, rates).union(
        doc_sizes.withColumn("copy", lit(0))
    )
    counts = copies.groupBy(doc_sizes.columns).agg(
        expr("size * max(copy) AS taken"), expr("count_if(copy = 0) AS n")
    )
    report = mixing.with_rates(
        counts.withColumn("n", expr("explode(sequence(1, n))")), rates, "mix"
    )
    return report.select("doc_id", "size", "mix.source_size", "mix.target", "taken")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    return find_contamination(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's Merkle root and tree, to be stored and compared with a later version of the corpus."""
    return fingerprint(read_documents(spark, sf_dir))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_kinds = [rule.kind for rule in PATTERN_RULES]
    scanned = SecretScanner().scan(read_documents(spark, sf_dir))
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, sf_dir, "documents"))


def quality_decisions(
    spark: SparkSession, sf_dir: str, max_trusted_bytes: int = MAX_TRUSTED_BYTES
) -> DataFrame:
    """Return each document's perplexity and whether it ranks in the best 90% for its language.

    Two trigram models are fitted on at most ``max_trusted_bytes`` of documents labelled as high quality, split equally
    across languages. Each document is scored by the model that was trained on neither it nor a duplicate of it.
    """
    docs = read_documents(spark, sf_dir)
    good_docs = docs.join(
        read_corpus_table(spark, sf_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    trusted = sample_labelled_documents(
        docs,
        good_docs.selectExpr("doc_id", "coalesce(lang, '') AS label"),
        max_trusted_bytes,
    )
    return KneserNeyModel.fit(
        trusted.repartition(spark.sparkContext.defaultParallelism), folds=2
    ).classify(docs)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences (``start:end``), holding out 1/5 of the labels."""
    docs = read_documents(spark, sf_dir)
    held_out = assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    spans = transform(
        "sentences", lambda sentence: concat_ws(":", sentence["start"], sentence["end"])
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        array_join(spans, ",").alias("sentences"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words removed per document as repeats of earlier 20-word passages (a count) and a digest of the rest."""
    deduped = remove_repeated_passages(read_documents(spark, sf_dir))
    digest = sha2(concat_ws(" ", words(col("text"))), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus, plus a unigram baseline."""
    docs = read_documents(spark, sf_dir)
    held_out = assign_fold(7) == 2
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 1/5 of the language labels."""
    docs = read_documents(spark, sf_dir)
    held_out = assign_fold(5) == 0
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pairwise divergence of same-language sources, and each source's top 200 overrepresented terms."""
    return audit_sources(read_documents(spark, sf_dir))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bytes removed per document as duplicate 200-byte substrings (a count) and a digest of the rest."""
    deduped = remove_repeated_bytes(read_documents(spark, sf_dir))
    n_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid embedding's whitened values on the top eight components, along with the whitening error.

    ``deviation`` is null if it overflows 64 bits; ``exact_deviation`` holds the full value.
    """
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    model = WhiteningModel.fit(embeddings, components=8, grid=EMBEDDING_GRID)
    whitened = keep(model.transform(embeddings))
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.size).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
        col("deviation").alias("exact_deviation"),
    )
