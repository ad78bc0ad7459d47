"""Spelling variants: words one edit apart, and the far more frequent word each is a slip of.

The search uses permuterm rotations. A word and its end mark are turned through all rotations, so that
any letter comes last once; leaving that letter out gives a prefix, and all words that differ in just this
letter (or lack it) have rotations that begin with that prefix. Rotations are dealt by prefix and sorted,
and each range of equal prefixes is scanned once. A range holds at most one word for each letter of the
alphabet, however many words there are.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import runtime

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# How many times more frequent a word must be to count as the form that another was meant to be.
TIMES = 10
_END = "$"


def word_counts(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: the maximal runs of letters in the texts, A-Z lower-cased, with their number."""
    runs = F.regexp_extract_all(text_column, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def prefix_ranges(words: DataFrame) -> DataFrame:
    """``(prefix, word, n, kind)``: each rotation as a prefix of its own (``whole``) and without its last letter.

    ``first`` and ``later`` tell these apart by whether the letter left out repeats the one before it: leaving
    out either of two equal neighbours gives the same word, which must count once.
    """
    size = F.length("word")
    turned = words.select("word", "n", F.concat("word", F.lit(_END), "word").alias("round"), size.alias("size"),
                          F.explode(F.sequence(F.lit(0), 2 * size)).alias("i"))
    whole = F.col("i") <= F.col("size")
    start = F.when(whole, F.col("i")).otherwise(F.col("i") - F.col("size"))
    length = F.col("size") + whole.cast("int")
    turned = turned.select("word", "n", whole.alias("whole"), F.substring("round", start + 1, length).alias("prefix"),
                           F.substring("word", start, F.lit(1)).alias("letter"))
    kind = F.when(F.col("whole"), "whole").when(F.endswith("prefix", "letter"), "later").otherwise("first")
    return turned.select("prefix", "word", "n", kind.alias("kind"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, n_near, best)`` for distinct words with counts: how many others are one inserted, deleted or
    replaced letter away, and the most frequent of these as ``(n, word)``, of equal ones the first."""
    entry = F.struct((-F.col("n")).alias("rank"), "word", "kind")
    ranges = prefix_ranges(words).repartition("prefix").groupBy("prefix").agg(
        F.sort_array(F.collect_list(entry)).alias("found")).filter(F.size("found") > 1)
    of_kind = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind))
    ranges = ranges.select("found", of_kind("whole").alias("wholes"), of_kind("first").alias("firsts"))
    links = ranges.select("found", "wholes", "firsts", F.explode("found").alias("x")).select(
        "x.word", (-F.col("x.rank")).alias("n"),
        F.when(F.col("x.kind") == "whole", F.col("firsts"))
        .otherwise(F.size("found") - F.col("wholes") - 1 + F.when(F.col("x.kind") == "first", F.col("wholes")).otherwise(0))
        .cast("bigint").alias("near"),
        F.when(F.col("found")[0]["word"] == F.col("x.word"), F.col("found")[1]).otherwise(F.col("found")[0]).alias("b"))
    links = links.select("word", "n", "near", F.struct("b.rank", "b.word").alias("b"))
    alone = words.select("word", "n", F.lit(0).cast("bigint").alias("near"),
                         F.lit(None).cast("struct<rank: bigint, word: string>").alias("b"))
    best = links.unionByName(alone).groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("b").alias("b"))
    return best.select("word", "n", "n_near", F.when(F.col("b").isNotNull(), F.struct(
        (-F.col("b.rank")).alias("n"), F.col("b.word").alias("word"))).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of words with a form: the last word that following the forms leads to.

    Each pass doubles the steps taken, over a stored table; a form is always more frequent, so no chain is long.
    """
    reached = runtime.cut_lineage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not reached.filter("moved").isEmpty():
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = runtime.cut_lineage(reached.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
    return reached.select("word", "root")


def group_variants(docs: DataFrame, text_column: str = "text", times: int = TIMES) -> DataFrame:
    """Every word of seven letters or more that occurs at least twice, with the form it is a variant of.

    ``n`` counts its occurrences and ``n_near`` the words one edit away. The most frequent of these is its
    ``form`` (of equal ones the first by code point) if it is ``times`` as frequent as the word; ``form_n`` is
    the form's count. ``root`` is where following the forms ends, the word itself if it has none. NULL texts
    have no words, repeated rows count each time, an empty table gives no rows, other columns are ignored.
    """
    near = near_words(runtime.cut_lineage(word_counts(docs, text_column)))
    slip = F.col("best.n") >= times * F.col("n")
    found = runtime.cut_lineage(near.select("word", F.when(slip, F.col("best.word")).alias("form"), "n", "n_near",
                                            F.when(slip, F.col("best.n")).alias("form_n")))
    return found.join(roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
