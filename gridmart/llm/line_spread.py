"""Boilerplate lines: text lines that stand on many distinct sites.

HyperLogLog sketches of the sites of each line merge by aggregation. The few lines whose estimate
lies too near the threshold to decide are counted exactly. Everything here is built from DataFrame
functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart import runtime

MIN_SITES = 10
SKETCH_LOG2_BUCKETS = 12
# Sketch estimates within this many relative standard errors of the threshold are counted exactly.
SURE_ERRORS = 4


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _digest(line: Column) -> Column:
    """128 bits that stand for a line without its outer white space; NULL for a blank line."""
    bare = F.trim(line, F.lit(" \t\n\v\f\r"))
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("h1"), F.xxhash64(F.lit("line"), bare).alias("h2")))


def line_positions(docs: DataFrame, id_column: str, text_column: str, site_column: str) -> DataFrame:
    """One row per non-blank line: document ``id`` and ``text_hash``, ``site``, ``position``, line digest."""
    text = F.col(text_column)
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"),
                       F.col(site_column).alias("site"), F.posexplode(_lines(text)).alias("position", "line"))
    return rows.withColumn("digest", _digest(F.col("line"))).filter("digest is not null").select(
        "id", "text_hash", "site", "position", "digest.h1", "digest.h2")


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines on at least ``min_sites`` distinct sites: ``h1, h2`` and the smallest document id with it."""
    sketched = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2_BUCKETS))).alias("sites"),
        F.min("id").alias("first_id"))
    margin = min_sites * SURE_ERRORS * 1.04 / 2 ** (SKETCH_LOG2_BUCKETS / 2)
    sketched = runtime.cut_lineage(sketched.filter(F.col("sites") >= min_sites - margin - 1))
    unsure = F.abs(F.col("sites") - min_sites) <= margin + 1
    exact = (lines.select("h1", "h2", "site")
             .join(sketched.filter(unsure).select("h1", "h2", "first_id"), ["h1", "h2"]).distinct()
             .groupBy("h1", "h2").agg(F.count("site").alias("sites"), F.min("first_id").alias("first_id"))
             .filter(F.col("sites") >= min_sites))
    return sketched.filter(~unsure).unionByName(exact).select("h1", "h2", "first_id")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, id_column: str = "doc_id",
                       text_column: str = "text", site_column: str = "source") -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more distinct sites.

    The document with the smallest id keeps its copies of such a line, so no text leaves the corpus
    altogether. Lines compare without outer white space. Blank lines stay, a NULL site counts as no
    site, NULL texts stay NULL. Repeated rows are treated alike; other columns pass through. Adds
    ``n_lines`` (all lines of the text; 0 for NULL) and ``n_removed``, in place of columns of that name.
    """
    docs = docs.drop(*{"n_lines", "n_removed"} - {id_column, text_column, site_column})
    lines = line_positions(docs, id_column, text_column, site_column)
    common = runtime.cut_lineage(widespread_lines(lines, min_sites))
    # Lines to remove are bits, 64 to a word: looking one up takes the same time however long the text is.
    doomed = (lines.join(common, ["h1", "h2"])
              .filter(~F.col("id").eqNullSafe(F.col("first_id")))
              .groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__text_hash"),
                       F.expr("position div 64").alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(position % 64 as int))")).alias("bits"))
              .groupBy("__id", "__text_hash")
              .agg(F.collect_list(F.struct("word", "bits")).alias("found"), F.sum(F.bit_count("bits")).alias("__gone")))
    bits = F.transform(F.sequence(F.lit(0).cast("bigint"), F.array_max("found.word")), lambda w: F.coalesce(
        F.get(F.filter("found", lambda f: f["word"] == w), F.lit(0))["bits"], F.lit(0)))
    doomed = doomed.select("__id", "__text_hash", "__gone", bits.alias("__doomed"))
    text, gone = F.col(text_column), F.coalesce("__gone", F.lit(0))
    word = lambda i: F.coalesce(F.get("__doomed", F.floor(i / 64).cast("int")), F.lit(0).cast("bigint"))
    kept = F.array_join(F.filter(_lines(text), lambda line, i: F.getbit(word(i), i % 64) == 0), "\n")
    same = docs[id_column].eqNullSafe(doomed["__id"]) & (F.xxhash64(docs[text_column]) == doomed["__text_hash"])
    return docs.join(doomed, same, "left").select(
        *[F.when(gone > 0, kept).otherwise(text).alias(c) if c == text_column else F.col(f"`{c}`")
          for c in docs.columns],
        F.when(text.isNull(), 0).otherwise(F.size(_lines(text))).cast("long").alias("n_lines"),
        gone.cast("long").alias("n_removed"))
