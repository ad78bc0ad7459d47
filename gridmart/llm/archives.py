"""Web archives (WARC) of crawled pages, and an ordered index of their captures.

Pages are written as WARC records through Spark's text writer, one archive per written file: equal
payloads are stored once and referred to by revisit records. Reading an archive back gives one capture
run, sorted by URL key and time. The index merge deals the runs out by key range; in each range a loser
tree merges the k sorted pieces, so the ranges one after the other are the capture histories of all URLs.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import runtime

# Payloads below this size are always stored in full.
MIN_SHARED_BYTES = 100
RECORDS_PER_ARCHIVE = 2000
_ID = "urn:x-capture:"
_NO_ID = "urn:x-capture-without-id:"
_END = "\r\n"

RUN_SCHEMA = ("run string, url_key string, captured_at string, record_id string, record_type string, refers_to string, "
              "payload_bytes long, payload_digest string, record_offset long")


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host, then the rest, so that a site's pages are neighbours; '' for NULL."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``(digest, first_id)`` of the payloads of at least 100 bytes that several pages have."""
    large = pages.filter(F.col("payload_bytes") >= MIN_SHARED_BYTES)
    return large.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter(
        "n > 1").select("digest", "first_id")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> None:
    """Writes one WARC record per page to gzipped archives in ``folder``.

    Of the pages with equal payloads of 100 bytes or more, the one with the smallest id is stored as
    response, the others as revisit records that refer to it. NULL payloads are empty; records of NULL
    URLs have no target. Pages with a NULL id get a random record id that reads back as NULL; as nothing can
    refer to them, payloads that only they have are stored with each. The records are dated with the time of
    writing.
    """
    payload = F.coalesce(payload_column, F.lit(""))
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("payload"),
                               "digest": F.sha2(F.col("payload").cast("binary"), 256)})
    pages = pages.join(runtime.cut_lineage(shared_payloads(pages)), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("id"))
    record_id = F.coalesce(F.concat(F.lit(_ID), F.col("id").cast("string")), F.concat(F.lit(_NO_ID), F.uuid()))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(_END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    when = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    field = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(_END))
    target = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.lit("<"), record_id, F.lit(">")), field("WARC-Date", when),
        F.coalesce(field("WARC-Target-URI", target), F.lit("")),
        field("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        F.when(revisit, field("WARC-Refers-To", F.lit(f"<{_ID}"), F.col("first_id").cast("string"), F.lit(">")))
        .otherwise(""),
        F.when(revisit, field("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit(_END))
    # The two line ends that close a record are the writer's line separator.
    (pages.select(F.concat(header, block).alias("value")).write.option("lineSep", _END * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, header fields, block)`` of every record of an open, uncompressed WARC stream."""
    while True:
        offset, line = stream.tell(), stream.readline()
        while line in (b"\r\n", b"\n"):
            offset, line = stream.tell(), stream.readline()
        if not line:
            return
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield offset, fields, stream.read(int(fields["content-length"]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bare = lambda value: value.strip("<>").removeprefix(_ID) if value and not value.startswith(f"<{_NO_ID}") else None
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            found = []
            data = pa.BufferReader(content.as_buffer())
            with gzip.GzipFile(fileobj=data) if path.endswith(".gz") else data as stream:
                for offset, fields, block in records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha256:")
                    size = len(payload)
                    if kind == "revisit":
                        size = next((int(line[15:]) for line in head.split(b"\r\n")
                                     if line.lower().startswith(b"content-length:")), 0)
                    else:
                        digest = hashlib.sha256(payload).hexdigest()
                    found.append((path, fields.get("warc-target-uri"), fields["warc-date"],
                                  bare(fields["warc-record-id"]), kind, bare(fields.get("warc-refers-to")), size,
                                  digest, offset))
            names = ["run", "url", "captured_at", "record_id", "record_type", "refers_to", "payload_bytes",
                     "payload_digest", "record_offset"]
            types = [pa.int64() if n in ("payload_bytes", "record_offset") else pa.string() for n in names]
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in ``folder``, one run per archive, each run sorted by URL key and time.

    Sizes and digests of responses are taken from the payload read back, those of revisits from their headers.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    read = files.select("path", "content").mapInArrow(_runs, RUN_SCHEMA.replace("url_key", "url"))
    keyed = read.select("run", url_key(F.col("url")).alias("url_key"), *read.columns[2:])
    return keyed.sortWithinPartitions("run", "url_key", "captured_at", "record_id")


class LoserTree:
    """Merges sorted iterators: each inner node remembers the loser of its match, so that a new head plays
    one match per level."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = run
                return
            if self._beats(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self._play(run)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges one key range: rows come run by run, each run sorted."""
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    if not len(table):
        return
    columns = (table[c].to_pylist() for c in ("url_key", "captured_at", "record_id"))
    keys = [(url, when, record is not None, record or "") for url, when, record in zip(*columns)]  # NULL first
    runs = table["run"].to_pylist()
    starts = [i for i in range(len(runs)) if not i or runs[i] != runs[i - 1]]
    pieces = [((keys[i], i) for i in range(a, b)) for a, b in zip(starts, [*starts[1:], len(runs)])]
    yield from table.take(pa.array([i for _, i in LoserTree(pieces)], pa.int64())).to_batches()


def merged_index(runs: DataFrame) -> DataFrame:
    """The captures of all runs in one order: by URL key, time and record id, partition after partition.

    The captures of one URL are neighbours, oldest first. A URL with very many captures may span ranges.
    """
    runs = runtime.cut_lineage(runs)
    order = ("url_key", "captured_at", "record_id")
    return runs.repartitionByRange(*order).sortWithinPartitions("run", *order).mapInArrow(_merge_range, RUN_SCHEMA)
