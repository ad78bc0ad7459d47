"""Runnable jobs over a folder of corpus tables: each takes (spark, data_folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.llm import (archives, decontamination, licenses, line_spread, mixing, repeats, simhash, toxicity,
                          url_templates, vector_search)
from gridmart.operators import star

# Source weights, dealt in turn to the sources in code point order, NULL last.
SOURCE_WEIGHTS = (3, 1, 2)
# Size of the mix as a share of all words.
MIX_SHARE = 1.5
URL_RULES = [
    url_templates.Rule("block", "net", "/"),
    url_templates.Rule("allow", "example.net", "/en/"),
    url_templates.Rule("block", "example.com", "/de/"),
    url_templates.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that saw two thirds of the labels.

    ``held_out`` marks the other third (by crc32 of the id), on which accuracy can be measured.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", "lang", held_out.alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"),
                         toxicity.is_toxic("score", "lang", model).alias("toxic_for_language"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its similarity and place."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that stand on ten or more distinct sources."""
    return line_spread.remove_boilerplate(_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed")


def dealt_weights(docs: DataFrame) -> DataFrame:
    """``(source, weight)``: SOURCE_WEIGHTS dealt in turn to the sources in code point order, NULL last."""
    ranked = star.surrogate_key(docs.select("source").distinct(), "rank", F.col("source").asc_nulls_last())
    turn = ((F.col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select("source", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn).alias("weight"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes, at most two epochs of each."""
    docs = _table(spark, folder, "documents")
    mixed = mixing.mix(docs, dealt_weights(docs), MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.fingerprint_hex("fingerprint").alias("fingerprint"), "component_id")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL may be crawled: by URL_RULES, else by what is known of its path template."""
    return url_templates.judge(_table(spark, folder, "pages"), URL_RULES)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives, reads them back, and returns the merged capture index."""
    archives_folder = runtime.new_run_dir(spark, "archives")
    archives.write_archives(_table(spark, folder, "pages"), archives_folder)
    index = archives.merged_index(archives.capture_runs(spark, archives_folder))
    return index.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url_key", "captured_at")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, on a grid of 1/256."""
    rows = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("embedding"))
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('Infinity'))"
    vectors = rows.filter(finite).select("id", F.transform("embedding", lambda x: F.floor(x * 256)).alias("vector"))
    return vector_search.top_k(vectors.filter("id % 50 = 0"), vectors, k=5)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that stand earlier in the corpus."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document names, where the common ones stand, and how far they restrict its reuse."""
    found = _table(spark, folder, "documents").select("doc_id", licenses.scan("text").alias("found")).select(
        "doc_id", "found.*")
    words, named = F.col("places.word"), F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("restriction").alias("score"))
