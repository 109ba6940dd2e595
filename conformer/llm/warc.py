"""Web archives in seekable Zstandard bundles.

Pages become WARC/1.1 records.  A bundle is a series of Zstandard frames, each holding some
whole records and readable on its own, closed by a seek table in a skippable frame, so any
Zstandard reader can still decompress the file from start to end.  An index maps every record
to its bundle, frame and place in the frame; one record costs one small read.

Tasks write bundles under names of their own, and a bundle counts only when the index names
it.  Spark stores the index when all tasks are done, so lost executors and repeated attempts
leave at most unused files.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.llm.storage import stored

#: Uncompressed bytes after which a frame is closed; a longer record has a frame of its own size.
FRAME_BYTES = 1 << 20
#: Compressed bytes after which a bundle is closed.
BUNDLE_BYTES = 1 << 30
#: A payload with more than one in so many pages is frequent.
FREQUENT_SHARE = 500
#: Numbers of the seekable Zstandard format: skippable frame, seek table footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id string, record_id string, bundle string, frame int, frame_start long, frame_bytes long, offset long, length long"
RECORD = ("page_id string, record_id string, url string, record_type string, payload_bytes long, payload_digest string, "
          "refers_to string, payload binary")


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) as payload, with sha1, n_bytes and refers_to.

    refers_to is the smallest page_id with the same payload, or NULL for that page itself and
    for payloads of fewer than ``least_bytes``.  Payloads that make up a large share of the pages are
    looked up where the rows are; there are at most FREQUENT_SHARE.  The others meet in a shuffle.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")})
    groups = stored(rows.where(F.col("n_bytes") >= least_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"), "repeated-payloads")
    total = pages.count()
    frequent = groups.where(F.col("n") * FREQUENT_SHARE > total).select("sha1", F.col("original").alias("frequent"))
    rows = rows.join(F.broadcast(frequent), "sha1", "left")
    # Rows that are settled get a key of their own, so they spread evenly and match nothing.
    rows = rows.withColumn("lookup", F.when(F.col("frequent").isNull(), F.col("sha1")).otherwise(F.concat(F.lit("-"), F.xxhash64("page_id", "url"))))
    rows = rows.join(groups.select(F.col("sha1").alias("lookup"), "original"), "lookup", "left")
    original = F.coalesce("frequent", "original")
    return rows.select("page_id", "url", "payload", "sha1", "n_bytes",
                       F.when(~original.eqNullSafe(F.col("page_id")), original).alias("refers_to"))


def record_id(page_id: str | None, digest: str) -> str:
    """The same page and payload always get the same record id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def _header_value(text: str) -> str:
    """``text`` without characters that would end a header line."""
    return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in text)


def warc_record(page_id: str | None, url: str | None, payload: bytes, sha1: str, n_bytes: int, refers_to: str | None, date: str) -> tuple[str, bytes]:
    """(record id, bytes) of a response, or of a revisit, which keeps the HTTP header but no payload."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    name = record_id(page_id, digest)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name), ("WARC-Date", date),
              ("WARC-Target-URI", _header_value(url or "about:blank")), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if page_id is not None:
        fields.append(("Page-ID", _header_value(page_id)))
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", record_id(refers_to, digest)), ("Refers-To-Page-ID", _header_value(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return name, head.encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a decompressed frame, as rows of RECORD."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        http = dict(line.split(": ", 1) for line in data[body:payload - 4].decode().split("\r\n")[1:])
        kind = fields["WARC-Type"]
        yield (fields.get("Page-ID"), fields["WARC-Record-ID"], fields["WARC-Target-URI"], kind, int(http["Content-Length"]),
               fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("Refers-To-Page-ID"),
               data[payload:end] if kind == "response" else None)
        at = end + 4


class BundleWriter:
    """Writes records into one bundle, a frame at a time, so memory holds one frame."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        files, path = fs.FileSystem.from_uri(folder)
        self.out = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written, self.waiting, self.places = 0, bytearray(), []

    def add(self, page_id: str | None, name: str, record: bytes) -> None:
        self.places.append((page_id, name, len(self.waiting), len(record)))
        self.waiting += record

    def close_frame(self) -> list[tuple]:
        """Write the waiting records; returns their rows of the index."""
        frame = zstandard.ZstdCompressor().compress(bytes(self.waiting))
        self.out.write(frame)
        rows = [(p, n, self.name, len(self.frames), self.written, len(frame), offset, length) for p, n, offset, length in self.places]
        self.frames.append((len(frame), len(self.waiting)))
        self.written += len(frame)
        self.waiting, self.places = bytearray(), []
        return rows

    def close(self) -> None:
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.out.close()


def write_archive(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` into bundles under ``folder``; returns the stored index.

    ``folder`` must be a place that all executors reach through pyarrow's file systems, and
    ``date`` (ISO 8601) is stated as the capture time.  The first page of equal payloads is a response, the
    others revisit it; payloads under ``least_bytes`` are always responses.  A NULL html is an
    empty payload, a NULL url becomes about:blank.  Rows that repeat the first page's id are
    responses too, with the same record id.  An empty table gives an empty index and no bundle.
    """
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(f"{path}/bundles", recursive=True)
    schema = pa.schema([("page_id", pa.string()), ("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()),
                        ("frame_start", pa.int64()), ("frame_bytes", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for k in range(batch.num_rows):
                page, url, payload, sha1, n_bytes, refers_to = (column[k].as_py() for column in batch.columns)
                bundle = bundle or BundleWriter(f"{folder}/bundles")
                bundle.add(page, *warc_record(page, url, payload or b"", sha1, n_bytes, refers_to, date))
                if len(bundle.waiting) >= FRAME_BYTES:
                    yield table(bundle.close_frame())
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle:
            if bundle.waiting:
                yield table(bundle.close_frame())
            bundle.close()

    rows = with_originals(pages, least_bytes).select(
        F.col("page_id").cast("string"), "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "sha1", "n_bytes", F.col("refers_to").cast("string"))
    rows.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of an archive: where each record lies."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(start, compressed bytes) of each frame of an open bundle, from the table at its end."""
    size = file.size()
    frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != _SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    entries = file.read_at(8 * frames, size - 9 - 8 * frames)
    places, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", entries):
        places.append((start, compressed))
        start += compressed
    return places


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in RECORD.split(", ")])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive (columns: RECORD), read frame by frame on all executors."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(f"{folder}/bundles")
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with files.open_input_file(f"{path}/{name}") as file:
                    places = seek_table(file)
                yield pa.RecordBatch.from_pydict({"bundle": [name] * len(places), "start": [p[0] for p in places], "size": [p[1] for p in places]},
                                                 pa.schema([("bundle", pa.string()), ("start", pa.int64()), ("size", pa.int64())]))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(f"{folder}/bundles")
        for batch in batches:
            for frame in batch.to_pylist():
                with files.open_input_file(f"{path}/{frame['bundle']}") as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(frame["size"], frame["start"]))
                yield _record_batch(list(parse_records(data)))

    bundles = read_index(spark, folder).select("bundle").distinct()
    placed = bundles.mapInArrow(frames, "bundle string, start long, size long")
    return placed.repartition("bundle", "start").mapInArrow(records, RECORD)


def fetch_records(wanted: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index name (columns: RECORD), reading only the frames they are in."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(f"{folder}/bundles")
        last, data = None, b""
        for batch in batches:
            for row in batch.to_pylist():
                if last != (row["bundle"], row["frame_start"]):
                    last = row["bundle"], row["frame_start"]
                    with files.open_input_file(f"{path}/{row['bundle']}") as file:
                        data = zstandard.ZstdDecompressor().decompress(file.read_at(row["frame_bytes"], row["frame_start"]))
                yield _record_batch(list(parse_records(data[row["offset"]:row["offset"] + row["length"]])))

    return wanted.repartition("bundle", "frame_start").sortWithinPartitions("bundle", "frame_start", "offset").mapInArrow(records, RECORD)
