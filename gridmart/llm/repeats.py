"""Removes byte passages that repeat across a corpus, exactly, by sorting suffixes.

A passage counts as repeated where a string of ``length`` bytes also starts earlier. Sorting every
suffix of a large corpus is out of reach, so the suffixes that can have an equal are found first:

1. Each string of ``length`` bytes is filed under the smallest hash among its 32-byte grams (its
   anchor). Equal strings have equal anchors, and neighbouring strings mostly share one, so strings
   travel as stretches of about 35.
2. Only stretches whose anchor occurs again go on. Of those equal as a whole the first stays, the
   others are repeats.
3. The suffixes in the remaining stretches are sorted with a deep-shallow sort, anchor by anchor:
   multikey quicksort, eight bytes at a time, down to a shallow depth, then blind tries for the groups
   that still share a long prefix. Each group of equals keeps its first member.

Anchors with very many different stretches would not fit one task. They are dealt out and sorted in parts;
the strings that have no earlier equal in their part meet once more by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.llm import tokens
from gridmart.operators import star

LENGTH = 100
GRAM = 32
SHALLOW_DEPTH = 24
# Anchors with more different stretches than this are sorted in parts of about this size.
CROWDED_ANCHOR = 400
PIECE_BYTES = 1 << 21
_PLACE = np.uint64((1 << 23) - 1)
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)


class _Hasher:
    """Hashes of any substrings of one buffer of bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = pow(_BASE, -1, 2**64)
        self.unpowers = np.cumprod(powers)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return tokens.mixed((self.sums[ends] - self.sums[starts]) * self.unpowers[starts])


def stretches(data: np.ndarray, edges: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """``(start, strings, anchor, whole)`` of every stretch of strings with one anchor.

    ``data`` holds texts one after the other, ``edges`` their ends; no string crosses an edge.
    """
    grams = length - GRAM + 1
    total = len(data) - length + 1
    if total <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hasher = _Hasher(data)
    hashes = hasher.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    low, width = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    while width * 2 <= grams:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    if width < grams:
        low = np.minimum(low[:len(low) - (grams - width)], low[grams - width:])
    anchor = (low & _PLACE).astype(np.int64)
    fits = np.ones(total + 1, bool)
    for edge in edges.tolist():
        fits[max(0, edge - length + 1):edge] = False
    fits[total:] = False
    first = np.flatnonzero(fits[:-1] & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~fits[:total - 1]]))
    last = np.flatnonzero(fits[:-1] & np.concatenate([(anchor[1:] != anchor[:-1]) | ~fits[1:total], [True]]))
    return first, last - first + 1, hashes[anchor[first]], hasher.of(first, last + length)


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into buffers of a few megabytes: ``(data, ends, rows, offsets in the row's text)``."""
    waiting, size = [], 0
    for row, text in enumerate(texts.fill_null("").cast(pa.binary())):
        whole = np.frombuffer(text.as_buffer(), np.uint8)
        for at in range(0, max(1, len(whole) - length + 1), PIECE_BYTES):
            part = whole[at:at + PIECE_BYTES + length - 1]
            if len(part) >= length:
                waiting.append((part, row, at))
                size += len(part)
            if size >= PIECE_BYTES:
                yield _joined(waiting)
                waiting, size = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(parts: list[tuple[np.ndarray, int, int]]) -> tuple[np.ndarray, ...]:
    data, rows, offsets = zip(*parts)
    return np.concatenate(data), np.cumsum([len(d) for d in data]), np.array(rows), np.array(offsets)


def _file_stretches(length: int):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends, rows, offsets in _pieces(batch.column("text"), length):
                start, strings, anchor, whole = stretches(data, ends, length)
                text = np.searchsorted(ends, start, "right")
                begin = np.concatenate([[0], ends[:-1]])[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows[text])), pa.array((start - begin + offsets[text])),
                     pa.array(strings), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["id", "start", "strings", "anchor", "whole"])
    return file


def equal_strings(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Class numbers of the strings at ``starts``: equal within a group means equal class; -1 for no equal."""
    classes = np.full(len(starts), -1, np.int64)
    at, open_ = groups.astype(np.int64), np.arange(len(starts))
    views = np.lib.stride_tricks.sliding_window_view
    depth = 0
    while depth < min(SHALLOW_DEPTH, length - 8) and len(open_):  # quicksort by the next eight bytes
        word = np.ascontiguousarray(views(data, 8)[starts[open_] + depth]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, at))
        open_, at, word = open_[order], at[order], word[order]
        open_, at = _still_tied(open_, np.concatenate([[True], (at[1:] != at[:-1]) | (word[1:] != word[:-1])]))
        depth += 8
    rest, done = length - depth, 0
    while len(open_):  # one level of all blind tries: skip to the byte where a member leaves the group's first
        pivots = np.searchsorted(at, at, "left")
        common = np.zeros(len(open_), np.int64)
        for a in range(0, len(open_), 1 << 16):
            part = slice(a, a + (1 << 16))
            differ = (views(data, rest)[starts[open_[part]] + depth]
                      != views(data, rest)[starts[open_[pivots[part]]] + depth])
            common[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), rest)
        same = common == rest
        numbers = np.cumsum(np.concatenate([[True], at[1:] != at[:-1]])) - 1 + done
        classes[open_[same]] = numbers[same]
        done = int(numbers[-1]) + 1
        open_, at, common = open_[~same], at[~same], common[~same]
        if len(open_):
            branch = data[starts[open_] + depth + common]
            order = np.lexsort((branch, common, at))
            open_, at, common, branch = open_[order], at[order], common[order], branch[order]
            open_, at = _still_tied(open_, np.concatenate([[True], (at[1:] != at[:-1]) | (common[1:] != common[:-1])
                                                           | (branch[1:] != branch[:-1])]))
    return classes


def _still_tied(members: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of groups of two or more with their group numbers; ``first`` marks where groups begin."""
    numbers = np.cumsum(first) - 1
    tied = np.bincount(numbers)[numbers] > 1 if len(numbers) else np.zeros(0, bool)
    return members[tied], numbers[tied]


def _runs(ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated strings as passages: neighbouring starts of one document join."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first], starts[last] + length


def _sort_suffixes(length: int):
    """Repeated passages among stretches ``(anchor, id, start, content, crowded)``; an anchor's rows come together.

    Of crowded anchors it also returns each string without an earlier equal, with its two hashes.
    """
    def settle(rows: pa.Table) -> pa.RecordBatch:
        content = rows["content"].combine_chunks()
        sizes = np.diff(np.frombuffer(content.buffers()[1], np.int32)[content.offset:content.offset + len(content) + 1])
        data = np.frombuffer(b"".join(content.to_pylist()), np.uint8)
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(sizes)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchors = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
        classes = equal_strings(data, (np.cumsum(sizes) - sizes)[owner] + within, anchors[owner], length)
        ids, starts = rows["id"].to_numpy()[owner], rows["start"].to_numpy()[owner] + within
        some = np.flatnonzero(classes >= 0)
        order = some[np.lexsort((starts[some], ids[some], classes[some]))]
        again = order[1:][classes[order[1:]] == classes[order[:-1]]]
        found = _runs(ids[again], starts[again], length) if len(again) else (np.zeros(0, np.int64),) * 3
        left = rows["crowded"].to_numpy()[owner]
        left[again] = False
        left = np.flatnonzero(left)
        at = ((np.cumsum(sizes) - sizes)[owner] + within)[left]
        hashes = [_Hasher(d).of(at, at + length).view(np.int64) for d in ((data, ~data) if len(left) else ())]
        columns = [np.concatenate(c) for c in zip(found, (ids[left], starts[left], starts[left] + length))]
        nulls = pa.nulls(len(found[0]), pa.int64())
        columns += [pa.concat_arrays([nulls, pa.array(h, pa.int64())]) for h in hashes or ([], [])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["id", "start", "end", "h1", "h2"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(len(b) for b in waiting) >= 10_000:  # the last anchor may go on in the next batch
                table = pa.Table.from_batches(waiting)
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1], "left"))
                if cut:
                    yield settle(table.slice(0, cut))
                    waiting = table.slice(cut).to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))
    return sort


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The content of each stretch, from whole texts with their lists of stretches."""
    for batch in batches:
        places = batch.column("places")
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(places).to_numpy())
        flat = places.flatten()
        starts, ends = flat.field("start").to_numpy(), flat.field("end").to_numpy()
        texts = batch.column("text").cast(pa.binary())
        for a in range(0, len(rows), 20_000):
            part, views = slice(a, a + 20_000), {}
            content = []
            for row, start, end in zip(rows[part].tolist(), starts[part].tolist(), ends[part].tolist()):
                if row not in views:
                    views = {row: memoryview(texts[row].as_buffer())}
                content.append(bytes(views[row][start:end]))
            yield pa.RecordBatch.from_arrays(
                [flat.field("anchor")[part], batch.column("id").take(pa.array(rows[part])), pa.array(starts[part]),
                 pa.array(content, pa.binary()), flat.field("crowded")[part]],
                names=["anchor", "id", "start", "content", "crowded"])


def repeated_passages(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED_ANCHOR) -> DataFrame:
    """``(id, start, end)`` in bytes of passages whose strings of ``length`` bytes all start earlier too.

    ``docs`` has a long ``id`` and a ``text``. Earlier means in a document with a smaller id, or further
    up in the same one. Passages of one document may overlap or touch.
    """
    texts = docs.select("id", "text", F.octet_length("text").cast("long").alias("size"), F.xxhash64("text").alias("h1"),
                        F.xxhash64(F.lit("copy"), "text").alias("h2"))
    sized = texts.select("id", "size", "h1", "h2").filter(F.col("size") >= length)
    originals = sized.groupBy("h1", "h2", "size").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = runtime.cut_lineage(
        sized.join(originals.filter("n > 1"), ["h1", "h2", "size"]).filter("id > first")
        .select("id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end")).distinct())

    texts = docs.select("id", "text")
    filed = texts.join(copies.select("id"), "id", "left_anti").mapInArrow(
        _file_stretches(length), "id long, start long, strings long, anchor long, whole long")
    filed = runtime.cut_lineage(filed)
    # Both sides of the join are stored, so that Spark can split an anchor that very many strings share.
    again = runtime.cut_lineage(filed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"))
    again = runtime.cut_lineage(filed.join(again, "anchor"))
    end = F.col("start") + F.col("strings") + length - 1
    firsts = again.groupBy("anchor", "whole", "strings").agg(F.min(F.struct("id", "start")).alias("first"))
    firsts = runtime.cut_lineage(firsts)
    whole = again.join(firsts, ["anchor", "whole", "strings"]).filter(F.struct("id", "start") != F.col("first"))
    whole = whole.select("id", "start", end.alias("end"))

    variety = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    part = F.pmod(F.xxhash64("first.id"), F.ceil(F.col("n") / crowded))
    open_ = firsts.join(variety, "anchor").select(
        F.when(F.col("n") > crowded, F.xxhash64("anchor", part)).otherwise(F.col("anchor")).alias("anchor"),
        "first.id", "first.start", "strings", (F.col("n") > crowded).alias("crowded"))
    places = open_.groupBy("id").agg(F.collect_list(
        F.struct("anchor", "start", end.alias("end"), "crowded")).alias("places"))
    content = texts.join(places, "id").mapInArrow(
        _cut_stretches, "anchor long, id long, start long, content binary, crowded boolean")
    settled = runtime.cut_lineage(content.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_suffixes(length), "id long, start long, end long, h1 long, h2 long"))
    strings = settled.filter("h1 is not null")
    earliest = strings.groupBy("h1", "h2").agg(F.min(F.struct("id", "start")).alias("first"),
                                               F.count(F.lit(1)).alias("n")).filter("n > 1")
    hashed = strings.join(earliest, ["h1", "h2"]).filter(F.struct("id", "start") != F.col("first"))
    sorted_, hashed = (t.select("id", "start", "end") for t in (settled.filter("h1 is null"), hashed))
    return copies.unionByName(whole).unionByName(sorted_).unionByName(hashed)


def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    kept, spans = [], []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), passages.to_pylist()):
        out, at, count = [], 0, 0
        for passage in sorted(found or (), key=lambda p: p["start"]):
            if passage["start"] > at or not count:
                out.append(text[at:passage["start"]])
                count += 1
            at = max(at, passage["end"])
        kept.append(b"".join([*out, text[at:]]) if count else None)
        spans.append(count)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], ["kept", "spans"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED_ANCHOR, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``kept`` (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    Every byte goes that is covered by a string of ``length`` bytes which also starts earlier, in a
    document with a smaller id or further up in the same one. Strings are judged on the input and never
    cross documents. ``n_spans`` counts the maximal removed runs. NULL texts count as empty. Equal rows
    count as one document and are treated alike. Different texts under one id are documents in order of their
    text; those without an id come last. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    if not docs.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or id is null").isEmpty():
        numbered = star.surrogate_key(docs.distinct(), "number", F.col("id").asc_nulls_last(), F.col("text"))
        numbered = runtime.cut_lineage(numbered)
        found = remove_repeats(numbered.select("number", "text"), length, crowded, "number", "text")
        found = numbered.withColumnRenamed("id", "own_id").join(found, "number").drop("number")
        same = docs["id"].eqNullSafe(found["own_id"]) & (docs["text"] == found["text"])
        return docs.join(found, same).select(F.col("id").alias(id_column), "kept", "n_bytes", "n_removed", "n_spans")
    passages = repeated_passages(docs, length, crowded).groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("passages"))
    found = docs.join(passages, "id", "left").withColumn(
        "out", F.arrow_udf(_without, "struct<kept: binary, spans: long>")("text", "passages"))
    size, kept = F.octet_length("text").cast("long"), F.coalesce("out.kept", F.col("text").cast("binary"))
    return found.select(F.col("id").alias(id_column), kept.alias("kept"), size.alias("n_bytes"),
                        (size - F.octet_length(kept)).alias("n_removed"), F.col("out.spans").alias("n_spans"))
