"""Operators and stages take tables whose other columns are named like their own results and inner columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridmart.llm import (decontamination, licenses, line_spread, mixing, repeats, simhash, spelling, toxicity)

OTHERS = ["id", "toxic", "n_lines", "n_removed", "size", "source_size", "target", "repeats", "weight", "fingerprint",
          "component_id", "kept", "word", "n", "labels", "site", "item_id", "similarity", "digest", "row", "step"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)  # texts made up for the test
    words = ["".join(draw.choices("abcdefghij", k=7)) for _ in range(400)]
    rows = [(i, " ".join(draw.choices(words, k=60)) + (" zzinsult" if i % 4 == 3 else "") + "\nShared line", "en", f"s{i % 12}", 5)
            for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *[F.lit(f"own {c}").alias(c) for c in OTHERS])


def test_stages_keep_the_columns(spark, docs, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(i, int(i % 4 == 3), "x") for i in range(120)], "doc_id long, toxic int, text string").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        own = [c for c in OTHERS if not (name == "mixing" and c == "repeats")]
        assert set(result.columns) == set(docs.columns) and len(result.columns) == len(docs.columns)
        kept = result.select(*own).distinct().collect()
        assert [tuple(r) for r in kept] == [tuple(f"own {c}" for c in own)], name
    shortened = corpus_pipeline.drop_boilerplate_lines(spark, docs, folder).filter("text not like '%Shared line'")
    assert shortened.count() == 119 and shortened.filter("n_chars = length(text)").count() == 119


def test_operators_ignore_them(docs):
    plain = docs.drop(*OTHERS)
    item = docs.sparkSession.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    for operator in (
        lambda d: line_spread.remove_boilerplate(d).select("doc_id", "text", "n_removed"),
        lambda d: mixing.mix(d, d.select(F.col("source"), F.lit(1).alias("weight")).distinct(), 1.5).select("doc_id", "repeats"),
        lambda d: simhash.near_duplicates(d), lambda d: repeats.remove_repeats(d), lambda d: spelling.group_variants(d),
        lambda d: decontamination.leaked_items(d, item), lambda d: d.select("doc_id", licenses.scan("text").alias("found")),
    ):
        assert sorted(map(str, operator(docs).collect())) == sorted(map(str, operator(plain).collect()))


def test_toxicity_is_learnt_beside_a_column_of_that_name(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 3).cast("int").alias("toxic"))
    assert toxicity.remove_toxic(docs, labels).filter("doc_id % 4 = 3").count() == 0
