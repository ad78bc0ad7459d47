"""Prepares a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_folder)`` and returns the documents it keeps; its result is written
as Parquet and read again as the next stage's ``docs``. All stages but the last keep the documents' columns.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.llm import decontamination, line_spread, mixing, queries, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels table, finds clean."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def _with_others_packed(docs: DataFrame) -> DataFrame:
    """``docs`` as id, text and source, the other columns in ``row``, where no operator's column can clash with them."""
    return docs.select("doc_id", "text", "source", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that stand on many sources; a shortened text gets its new ``n_chars``."""
    cleaned = line_spread.remove_boilerplate(_with_others_packed(docs))
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("text"), "n_chars": length.alias("n_chars")}
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return decontamination.remove_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each with ``repeats``: how often it takes them."""
    mixed = mixing.mix(_with_others_packed(docs), queries.dealt_weights(docs), queries.MIX_SHARE).filter("repeats > 0")
    kept = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "repeats"]
    return mixed.select(*kept, "repeats")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``, each stored before the next begins.

    What a stage stores on its way goes once its result is written, and all but the last result at the end.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = runtime.new_run_dir(spark, "corpus")
    with ExitStack() as earlier:
        for name, stage in STAGES:
            last = name == STAGES[-1][0]
            path = result if last else earlier.enter_context(runtime.scratch_dir(spark, name))
            with runtime.temporary_tables():
                stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
