"""Near-duplicate documents by SimHash: word-shingle fingerprints linked by their bit distance.

The search meets in the middle. Two fingerprints that differ in at most ``radius`` bits differ in at
most ``radius // 2`` bits of their upper or of their lower half. So every fingerprint emits, for each
half, all variants within half the radius; the variants are shuffled and meet the fingerprints that
own such a half; colliding pairs are verified on all 64 bits. One fingerprint costs
2 * (1 + 32) rows at radius 3 (ball hashing of whole fingerprints would cost 2,081).

Halves owned by very many fingerprints (large groups of near copies) would still collide in pairs
without bound. Their fingerprints are linked through whole 64-bit variants instead: everything that
reaches a variant is linked to the fingerprint nearest to it, which finds the same groups with a
number of rows in proportion to the fingerprints.

Every table here grows with the documents, so joins are hinted to shuffle: a table just small enough
to be broadcast would pass through the driver's memory, several of them at once.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.llm import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Halves owned by more fingerprints than this are searched through whole variants.
CROWDED_HALF = 64
HASH_SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLOCK = 255  # rows of bits that one byte can count


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingle hashes have it.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    total = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    step = _BLOCK * 256
    for at in range(0, total, step):
        spans = zip(starts[at:min(at + step, total)], ends[at:at + step])
        hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in spans], "<u8")
        hashes = np.concatenate([hashes, np.zeros(-len(hashes) % _BLOCK, "<u8")])
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.reshape(-1, _BLOCK, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(ones * 2 > total).tolist())


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` of a string column as a signed 64-bit integer; NULL counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                           for t in texts.cast(pa.binary())], np.uint64)
        return pa.array(values.view(np.int64))

    return hashed(text)


def fingerprint_hex(value: Column | str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _flips(bits: int, most: int) -> list[int]:
    """Every mask of up to ``most`` set bits out of ``bits``, as signed 64-bit integers."""
    masks = [sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(prints: DataFrame, radius: int = MAX_DISTANCE, crowded: int = CROWDED_HALF) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of column ``fingerprint``.

    Any two fingerprints at most ``radius`` bits apart end up connected, and every link joins two
    fingerprints at most ``radius`` bits apart. Pairs that share a crowded half are connected
    through their neighbours, not all listed.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("side", "half"))
    counts = halves.groupBy("side", "half").agg(F.count(F.lit(1)).alias("owners"))
    variants = halves.select(
        F.col("fingerprint").alias("a"), "side",
        F.explode(F.transform(F.array(*map(F.lit, _flips(32, radius // 2))),
                              lambda m: F.col("half").bitwiseXOR(m.cast("long")))).alias("half"))
    calm = halves.join(counts.filter(F.col("owners") <= crowded).hint("merge"), ["side", "half"], "left_semi")
    near = (variants.join(calm.withColumnRenamed("fingerprint", "b").hint("merge"), ["side", "half"])
            .filter((F.col("a") != F.col("b")) & (_distance("a", "b") <= radius))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))

    # Few halves are crowded: a hash table of one partition's spares sorting the variants.
    crowds = counts.filter(F.col("owners") > crowded).hint("shuffle_hash")
    busy = runtime.cut_lineage(variants.join(crowds, ["side", "half"], "left_semi").select("a").distinct())
    return near.distinct().unionByName(_links_by_whole_variants(busy, radius))


def _links_by_whole_variants(prints: DataFrame, radius: int) -> DataFrame:
    """Links among the fingerprints of column ``a``: each one to the nearest owner of a shared variant."""
    balls = prints.select("a", F.explode(F.array(*map(F.lit, _flips(64, radius - radius // 2)))).alias("flip")).select(
        F.col("a").bitwiseXOR(F.col("flip").cast("long")).alias("variant"), "a",
        F.bit_count(F.col("flip").cast("long")).alias("flipped"))
    nearest = balls.groupBy("variant").agg(F.min(F.struct("flipped", "a")).alias("near"),
                                           F.count(F.lit(1)).alias("reached_by"))
    nearest = nearest.filter("reached_by > 1").select("variant", F.col("near.a").alias("b"),
                                                      F.col("near.flipped").alias("b_flipped"))
    return (balls.join(nearest.hint("merge"), "variant")
            .filter((F.col("a") != F.col("b")) & (F.col("flipped") + F.col("b_flipped") <= radius))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents link if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest id that can be reached over links, the document's own included. Texts without words
    (NULL, empty, blank) have fingerprint 0 and link like any other; repeated rows stay repeated;
    an empty table gives no rows; other columns are ignored.
    """
    prints = runtime.cut_lineage(docs.select(
        F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")))
    owners = runtime.cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    labels = components.connected(links(owners.select("fingerprint"), radius))
    groups = owners.join(labels.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Rows repeated under one id count as one document and all stay if it does; the columns are those of ``docs``.
    """
    kept = near_duplicates(docs, id_column, text_column).filter(F.col(id_column).eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col(id_column).alias("__kept")).distinct()
    return docs.join(kept.hint("merge"), docs[id_column].eqNullSafe(kept["__kept"]), "left_semi")
