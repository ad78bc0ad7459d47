"""Benchmark decontamination: documents that contain an item of a benchmark, whole or nearly so.

A window as long as the item slides over the document. Windows and items have SimHash fingerprints
of their weighted five-word shingles; a multi-index over the blocks of the item fingerprints returns
every item within the radius; the exact weighted similarity of the shingles then decides. Windows
that share no shingle with any item have similarity 0 and are not fingerprinted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.llm import tokens

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A similarity of 0.8 gives 10 differing bits of 64 on average, with a standard deviation of 3.
MAX_DISTANCE = 20
BLOCKS = 8
# Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 20_000
_BYTE_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words."""
    total = max(0, len(hashes) - SHINGLE_WORDS + 1)
    out = np.zeros(total, np.uint64)
    for k in range(SHINGLE_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + total]
    return tokens.mixed(out)


def _signs(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1)
    return (bits * 2.0 - 1.0) * weights[:, None]


def _window_starts(places: np.ndarray, size: int, total: int) -> np.ndarray:
    """Where windows of ``size`` shingles begin that hold one of the ``places`` (in order)."""
    runs = np.split(places, np.flatnonzero(np.diff(places) >= size) + 1)
    return np.concatenate([np.arange(max(0, r[0] - size + 1), min(r[-1], total - size) + 1) for r in runs])


class BenchmarkIndex:
    """Items by shingle, and by blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids, self.shingles = [], []
        for item, text in items:
            found = [w.hashes for w in tokens.words(pa.array([text], pa.string()), overlap=1 << 20)]
            found = shingles(np.concatenate(found)) if found else np.zeros(0, np.uint64)
            if len(found):
                self.ids.append(item)
                self.shingles.append(found)
        self.owners = defaultdict(list)
        for k, found in enumerate(self.shingles):
            for s in set(found.tolist()):
                self.owners[s].append(k)
        self.known = np.array(sorted(self.owners), np.uint64)
        self.top_weight = float(np.log1p(len(self.ids)))
        self.weights = np.array([np.log1p(len(self.ids) / len(self.owners[s])) for s in self.known.tolist()])
        self.lengths = np.array([len(s) for s in self.shingles], np.int64)
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        sums = [_signs(s, self.weigh(s)).sum(axis=0) for s in self.shingles]
        self.prints = np.packbits(np.array(sums).reshape(-1, 64) > 0, axis=1)
        values = np.arange(256, dtype=np.uint8)
        # near[block][value]: the items whose block differs from the value in few enough bits
        self.near = [_BYTE_BITS[values[:, None] ^ self.prints[None, :, b]] <= MAX_DISTANCE // BLOCKS
                     for b in range(BLOCKS)]

    def weigh(self, found: np.ndarray) -> np.ndarray:
        """Rare shingles weigh more: log(1 + items / items with the shingle); unknown ones as if in one item."""
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        return np.where(self.known[at] == found, self.weights[at], self.top_weight)

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of the shingles, repeats included."""
        have, want = Counter(window.tolist()), self.counts[item]
        every = np.array(list(have.keys() | want.keys()), np.uint64)
        pairs = np.array([(have[s], want[s]) for s in every.tolist()])
        weights = self.weigh(every)
        return float((pairs.min(axis=1) * weights).sum() / (pairs.max(axis=1) * weights).sum())

    def matches(self, found: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``(item, first shingle, similarity)`` of the best window of each item in one text's shingles."""
        longest = int(self.lengths.max())
        for near in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * longest) + 1):
            low, high = max(0, int(near[0]) - longest), min(len(found), int(near[-1]) + longest + 1)
            part = found[low:high]
            sums = np.concatenate([np.zeros((1, 64)), np.cumsum(_signs(part, self.weigh(part)), axis=0)])
            shared = defaultdict(list)
            for place, s in zip((near - low).tolist(), part[near - low].tolist()):
                for k in self.owners[s]:
                    shared[k].append(place)
            for k, places in shared.items():
                size = min(int(self.lengths[k]), len(part))
                at = _window_starts(np.array(places), size, len(part))
                prints = np.packbits(sums[at + size] - sums[at] > 0, axis=1)
                close = np.any([self.near[b][prints[:, b], k] for b in range(BLOCKS)], axis=0)
                at = at[close & (_BYTE_BITS[prints ^ self.prints[k]].sum(axis=1) <= MAX_DISTANCE)]
                scored = [(self.similarity(part[a:a + size], k), -a) for a in at.tolist()]
                if scored and max(scored)[0] >= MIN_SIMILARITY:
                    yield k, low - max(scored)[1], max(scored)[0]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float, int, int]]:
        """``(row, item id, similarity, first byte, end byte)`` of every item found in the texts."""
        maybe = np.zeros(1 << 20, bool)
        maybe[(self.known >> np.uint64(44)).astype(np.int64)] = True
        for chunk in tokens.words(texts, overlap=1 << 18):
            found = shingles(chunk.hashes)
            spots = np.flatnonzero(maybe[(found >> np.uint64(44)).astype(np.int64)])
            spots = spots[np.isin(found[spots], self.known)]
            spots = spots[chunk.pieces[spots] == chunk.pieces[spots + SHINGLE_WORDS - 1]]
            for hits in np.split(spots, np.flatnonzero(np.diff(chunk.pieces[spots])) + 1) if len(spots) else ():
                piece = chunk.pieces[hits[0]]
                first, end = np.searchsorted(chunk.pieces, [piece, piece + 1])
                for k, at, similarity in self.matches(found[first:end - SHINGLE_WORDS + 1], hits - first):
                    last = min(end - 1, first + at + self.lengths[k] + SHINGLE_WORDS - 2)
                    yield (int(chunk.rows[first]), self.ids[k], similarity, int(chunk.starts[first + at]),
                           int(chunk.ends[last]))


def _indexes(benchmark: DataFrame, item_column: str, item_text_column: str) -> Iterator[BenchmarkIndex]:
    """The items that can be found, in indexes of bounded size: one for each pass over the documents."""
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    items = items.filter("text is not null").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    # Items without an id are dealt out by their text.
    dealt = F.pmod(F.xxhash64("item", F.when(F.col("item").isNull(), F.col("text"))), F.lit(passes))
    for k in range(passes):
        index = BenchmarkIndex([tuple(r) for r in items.filter(dealt == k).orderBy("item", "text").toLocalIterator()])
        if index.ids:
            yield index


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: the document's id, ``item_id``, ``similarity`` (0.8 to 1) of the best window and its
    place in the UTF-8 text, ``start_byte`` to ``end_byte``. Whole texts are searched. NULL and
    empty texts, and items of under five words, match nothing. Repeated documents and items are reported
    once per row pair of ids, in which NULL counts as an id. The items are looked for in passes of bounded size.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType),
                           T.StructField("item_id", T.LongType()), T.StructField("similarity", T.DoubleType()),
                           T.StructField("start_byte", T.LongType()), T.StructField("end_byte", T.LongType())])
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_column, item_text_column):
        out = out.unionByName(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            _searcher(index, schema), schema))
    best = F.max_by(F.struct("similarity", "start_byte", "end_byte"), F.struct("similarity", -F.col("start_byte")))
    return out.groupBy(id_column, "item_id").agg(best.alias("best")).select(id_column, "item_id", "best.*")


def _searcher(index: BenchmarkIndex, schema: T.StructType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(index.search(batch.column("text")))
            rows, items, scores, starts, ends = zip(*found) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                 pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                names=schema.names)
    return search


def _holds_item(text: str, index: BenchmarkIndex) -> Column:
    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        found[[row for row, *_ in index.search(texts)]] = True
        return pa.array(found)

    return holds(text)


def remove_leaked(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found; their columns stay as they are.

    Each row is judged by its own text, whatever its id.
    """
    for index in _indexes(benchmark, "item_id", "text"):
        docs = docs.filter(~_holds_item(text_column, index))
    return docs
