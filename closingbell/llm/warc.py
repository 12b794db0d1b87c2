"""Web archives: pages written as WARC records, and records read back as rows of chunks.

A payload is a sequence of chunks from the start: rows of record id, chunk number and
bytes, each with the digest of all bytes so far. A long payload becomes a record with
continuation records (WARC segments), so neither writing nor reading ever holds more of
it than a chunk. Writing and reading go through Spark's text files and so reach any store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.storage import fresh_folder, stored

#: Bytes of a chunk at most.
CHUNK_BYTES = 65_536
#: Payloads of fewer bytes are never replaced by a reference to an equal one.
LEAST_REVISIT_BYTES = 100

_VERSION, _END = "WARC/1.1\r\n", "\r\n\r\n"
#: What stands between a record and the next; no chunk may contain it.
_SEAM = (_END + _VERSION).encode()


def chunk_ends(payload: memoryview, most: int) -> Iterator[int]:
    """Where to cut a UTF-8 payload: within ``most`` bytes, between characters, and inside every seam."""
    at, size = 0, len(payload)
    while at < size:
        end = min(size, at + most)
        while end < size and end > at + 1 and payload[end] & 0xC0 == 0x80:
            end -= 1
        # The blank line before a block can be the start of a seam as well.
        seam = (_END.encode() + payload[at:end]).find(_SEAM)
        if seam >= 0:
            end = at + seam + len("WARC")
        yield end
        at = end
    if not size:
        yield 0


def _joined(rows, most: int = 4_000_000):
    """The same rows in larger batches of about so many bytes."""

    def gather(batches):
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in rows(batches):
            held.append(batch)
            size += batch.nbytes
            if size > most or len(held) >= 2000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return gather


def plan_records(pages: DataFrame) -> DataFrame:
    """Adds payload_bytes, payload_digest, record_type and refers_to to pages with page_id and html.

    Of equal payloads of at least LEAST_REVISIT_BYTES those with the smallest page_id are
    responses and the others revisits of it; a page without an id revisits, unless none of
    its equals has one. Null html is an empty payload. Repeated rows each get a record.
    """
    html = F.coalesce("html", F.lit(""))
    described = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"), F.sha2(html.cast("binary"), 256).alias("payload_digest"))
    firsts = described.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest").agg(F.min("page_id").alias("_first"), F.count("*").alias("_pages")).where("_pages > 1")
    joined = described.join(stored(firsts.select("payload_digest", "_first"), "repeated-payloads"), "payload_digest", "left")
    refers_to = F.when(F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return joined.withColumn("refers_to", refers_to).withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")).drop("_first")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for null; line breaks in a value would end the header."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, most: int = CHUNK_BYTES) -> None:
    """Writes one record per page, and its continuations, to text files that are valid WARC 1.1."""
    planned = plan_records(pages).withColumn("record_id", F.uuid())
    headers = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def cut(batches):
        for batch in batches:
            payload = batch.column("html")
            for row in range(batch.num_rows):
                revisit = batch.column("record_type")[row].as_py() == "revisit"
                view = memoryview(b"" if revisit else payload[row].as_buffer() or b"")
                start, digest = 0, hashlib.sha256()
                for number, end in enumerate(chunk_ends(view, most)):
                    digest.update(view[start:end])
                    so_far = None if revisit else digest.hexdigest()
                    head = [batch.column(x).slice(row, 1) for x in ("record_id", *headers)]
                    yield pa.RecordBatch.from_arrays([*head, pa.array([number]), pa.array([end == len(view)]), pa.array([str(view[start:end], "utf-8")]), pa.array([end - start]), pa.array([so_far], pa.string())], ["record_id", *headers, "chunk", "last", "data", "n_bytes", "digest_so_far"])
                    start = end

    fields = "record_id string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, chunk long, last boolean, data string, n_bytes long, digest_so_far string"
    rows = planned.select("record_id", *headers, "html").mapInArrow(_joined(cut), fields)
    segmented = (F.col("chunk") > 0) | ~F.col("last")
    first = F.col("chunk") == 0
    record = F.concat(
        F.lit(_VERSION + "WARC-Type: "), F.when(first, F.col("record_type")).otherwise("continuation"),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(first, F.col("record_id")).otherwise(F.uuid()), F.lit(">"))),
        _header("WARC-Date", F.date_format(F.convert_timezone(None, F.lit("UTC"), F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.when(first, F.col("payload_digest")))),
        _header("X-Digest-So-Far", F.concat(F.lit("sha256:"), "digest_so_far")),
        _header("WARC-Segment-Number", F.when(segmented, F.col("chunk") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">")))),
        _header("WARC-Segment-Total-Length", F.when(~first & F.col("last"), F.col("payload_bytes"))),
        _header("WARC-Profile", F.when(F.col("record_type") == "revisit", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("X-Page-ID", F.when(first, F.col("page_id"))),
        _header("X-Payload-Length", F.when(first, F.col("payload_bytes"))),
        _header("X-Refers-To-Page", F.when(first, F.col("refers_to"))),
        _header("Content-Type", F.lit("text/html; charset=utf-8")), _header("Content-Length", F.col("n_bytes")), F.lit(_END), F.col("data"),
    )
    rows.select(record.alias("value")).write.option("lineSep", _END).text(folder)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per WARC record in the folder: its headers, as a map, and its block.

    Blocks hold no seam between records, as :func:`write_archives` sees to, so files can be
    split anywhere. A block whose length is not the one its header states raises an error.
    """
    records = spark.read.option("lineSep", _END + _VERSION).text(folder)
    end = F.instr("value", _END)
    head = F.regexp_replace(F.left("value", end - 1), r"^WARC/1\.1\r\n", "")
    rows = records.select(F.str_to_map(head, F.lit("\r\n"), F.lit(": ")).alias("headers"), F.substr("value", end + 4).alias("block"))
    stated = F.col("headers")["Content-Length"].cast("long")
    # The last record of a file still carries the end that the others lost to the seam.
    block = F.when((F.octet_length("block") == stated + 4) & F.col("block").endswith(_END), F.left("block", F.length("block") - 4)).otherwise(F.col("block"))
    rows = rows.withColumn("block", block)
    wrong = F.raise_error(F.concat(F.lit("A record's block is not as long as its header says: "), F.col("headers")["WARC-Record-ID"]))
    return rows.withColumn("block", F.when(F.octet_length("block") == stated, F.col("block")).otherwise(wrong))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per page of the archives: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Length and digest of responses are taken anew from the bytes read. Chunks of one
    payload meet in order in one task, which passes each on to the digest and lets it go.
    A chunk up to which the digest is not the one stated raises an error.
    """
    chunks = read_chunks(spark, folder)

    def get(name: str) -> Column:
        return F.col("headers")[name]

    chunks = chunks.select(
        F.coalesce(get("WARC-Segment-Origin-ID"), get("WARC-Record-ID")).alias("record_id"), F.coalesce(get("WARC-Segment-Number").cast("long"), F.lit(0)).alias("segment"),
        get("WARC-Type").alias("type"), get("X-Page-ID").cast("long").alias("page_id"), get("X-Payload-Length").cast("long").alias("stated_bytes"),
        F.substring_index(get("WARC-Payload-Digest"), ":", -1).alias("stated_digest"), get("X-Refers-To-Page").cast("long").alias("refers_to"), "block",
        F.substring_index(get("X-Digest-So-Far"), ":", -1).alias("digest_so_far"),
    )
    whole = chunks.where("segment = 0")
    digest = F.sha2(F.col("block").cast("binary"), 256)
    wrong = F.raise_error(F.concat(F.lit("A payload's digest is not the one stated: "), "record_id"))
    whole = whole.select(
        "page_id", F.when(F.col("type") == "revisit", F.col("stated_bytes")).otherwise(F.octet_length("block")).cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("stated_digest")).when(digest == F.coalesce("digest_so_far", digest), digest).otherwise(wrong).alias("payload_digest"), F.col("type").alias("record_type"), "refers_to",
    )

    def join(batches):
        current, digest, total, page = None, hashlib.sha256(), 0, None
        done: list[tuple] = []
        for batch in batches:
            for record, stated, owner, block in zip(*(batch.column(x) for x in ("record_id", "digest_so_far", "page_id", "block")), strict=True):
                if record.as_py() != current:
                    if current is not None:
                        done.append((page, total, digest.hexdigest()))
                    current, digest, total, page = record.as_py(), hashlib.sha256(), 0, owner.as_py()
                digest.update(block.as_buffer())
                if stated.is_valid and stated.as_py() != digest.hexdigest():
                    raise ValueError(f"A payload's digest is not the one stated: {current}")
                total += len(block.as_buffer())
        if current is not None:
            done.append((page, total, digest.hexdigest()))
        columns = list(zip(*done, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["page_id", "payload_bytes", "payload_digest"])

    parts = chunks.where("segment > 0").select("record_id", "segment", "page_id", "block", "digest_so_far").repartition("record_id").sortWithinPartitions("record_id", "segment")
    long = parts.mapInArrow(join, "page_id long, payload_bytes long, payload_digest string")
    return whole.union(long.select("*", F.lit("response"), F.lit(None).cast("long")))


def archive_round_trip(pages: DataFrame, most: int = CHUNK_BYTES) -> DataFrame:
    """Writes the pages to new archives in the shared folder and reads what they hold."""
    folder = fresh_folder(pages, "archives")
    write_archives(pages, folder, most)
    return read_payloads(pages.sparkSession, folder)
