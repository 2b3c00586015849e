"""Queries that run each operator with its production parameters on the full tables of a corpus directory.

Most results are compact: they contain document IDs, counts and digests instead of the text itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm import pii_patterns, secret_scan
from touchledger.llm.corpus import fold, read_documents, read_table, text_or_empty
from touchledger.llm.decontamination import find_leaks
from touchledger.llm.mixing import mix_sources, compute_sampling_rates
from touchledger.llm.pii_training import fit_tagger, label_with_patterns
from touchledger.llm.quality import fit_quality, with_statistics
from touchledger.llm.sharding import DIMENSIONS, shard_by_curve
from touchledger.llm.simhash import simhash_groups
from touchledger.llm.substring_dedup import remove_duplicate_substrings
from touchledger.llm.threshold_search import quantise, top_k
from touchledger.llm.toxicity import ToxicityModel, fit_toxicity
from touchledger.scratch import materialize

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SHARDS = 16

_PARTS = ("kind", "start", "end")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality. A fifth of the documents are ``held_out`` of training for evaluation."""
    doc_stats = materialize(
        with_statistics(read_documents(spark, sf_dir)).select("doc_id", "statistics")
    )
    held_out = fold(5) == 0
    model = fit_quality(
        doc_stats, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(doc_stats), held_out, QUALITY_THRESHOLD)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, holding out the labels of a third of the documents."""
    labels = read_table(spark, sf_dir, "labels").filter(~_toxicity_holdout())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, and flag those whose labels are ``held_out`` of training."""
    scored = toxicity_model(spark, sf_dir).score(read_documents(spark, sf_dir))
    return _select_predictions(scored, _toxicity_holdout(), TOXICITY_THRESHOLD)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an ordered, corpus-sized document mix, weighting each source by the square root of its size."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII (emails, IP addresses, card and phone numbers) per document with a tagger trained on the corpus."""
    docs = read_documents(spark, sf_dir)
    return _summarise_spans(
        fit_tagger(label_with_patterns(docs)).scan(docs), pii_patterns.PII_KINDS
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component (edges: Hamming distance <= 3)."""
    groups = simhash_groups(read_documents(spark, sf_dir))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect credentials in each document."""
    return _summarise_spans(
        secret_scan.scan_secrets(read_documents(spark, sf_dir)), secret_scan.BASE_KINDS
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item IDs and maximum similarity."""
    return find_leaks(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the top 10 neighbours by inner product of each one whose ID is divisible by 100."""
    vectors = quantise(read_table(spark, sf_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise removals per document when each 50-byte substring is kept only in the first document containing it."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(read_documents(spark, sf_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def curve_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to one of 16 shards with equal row counts, clustered by language, source and length.

    ``law`` is the balancing criterion. ``grown_shard`` is null because adding a shard moves every curve boundary.
    """
    content = text_or_empty().cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        *DIMENSIONS,
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    balance_criterion = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = shard_by_curve(docs, SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_criterion,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def _toxicity_holdout() -> Column:
    return fold(3) == 1


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _summarise_spans(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return base span counts by kind, a digest of the base spans, and all spans formatted as ``kind:start:end``."""
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[field] for field in _PARTS))
            ),
            ",",
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans("spans").alias("spans")
    )
