"""Runnable queries over a folder of tables, one per operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.llm import (
    byte_pairs,
    contamination,
    licenses,
    near_duplicates,
    neighbours,
    pages,
    personal_data,
    quality,
    ranked_search,
    repeated_spans,
    toxicity,
    url_rules,
)
from gridmargin.llm.samples import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), path)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it reaches 0.7."""
    scored = quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, whether it reaches the threshold, and the offending sentences."""
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    toxic = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", toxic.alias("predicted"), "sentences")


def _listed(spans: Column) -> Column:
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(text, ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind, a digest of the rule spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = personal_data.KINDS[:4]
    counts = [_count_of(k).alias(f"n_{k}") for k in kinds]
    rules = F.filter("personal_data", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *counts, F.sha2(_listed(rules), 256).alias("base_sha256"), _listed(F.col("personal_data")).alias("spans")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences in every document: where short names stand, and the labels of names and statements."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))

    def joined(*labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    named, starts = F.col("names.label"), F.col("names.start")
    match = F.coalesce(F.array_max("statements.match"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(named, F.col("statements.label")).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(match).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = pages.extract_main_text(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document is the one that stays."""
    found = near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_spans_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    left = repeated_spans.remove_repeated_spans(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by documents, one row for each pair."""
    return contamination.find_benchmark_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


# Sites whose articles may enter the corpus, and parts of them that may not.
SITE_RULES = (
    url_rules.SiteRule("org", "/", "allow"),
    url_rules.SiteRule("example.org", "/es/", "block"),
    url_rules.SiteRule("example.org", "/en/1", "block"),
    url_rules.SiteRule("com", "/fr/", "allow"),
    url_rules.SiteRule("com", "/de/", "block"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every web page's address."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
