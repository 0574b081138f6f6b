"""Web archives in seekable Zstandard bundles."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import join_groups, stored
from tenureflow.session import fresh_folder, ship_package

# The seekable format: a skippable frame that ends with the number of frames, a descriptor and a magic number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
VERSION = b"WARC/1.1\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URI = "unknown:"  # every record has to name a target, also that of a page without a URL
READ_BYTES = 64 << 20  # unpacked bytes that one task reads


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, decompressed) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(archive: io.IOBase, size: int) -> list[tuple[int, int, int]]:
    """(start, compressed, decompressed) of each frame, read from the end of a bundle."""
    archive.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", archive.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    archive.seek(size - 9 - 8 * count)
    sizes, start, frames = struct.iter_unpack("<II", archive.read(8 * count)), 0, []
    for compressed, whole in sizes:
        frames.append((start, compressed, whole))
        start += compressed
    return frames


def warc_record(fields: dict[str, object], payload: bytes) -> bytes:
    """One record; fields without a value are left out and line ends inside values are percent-encoded."""
    clean = lambda v: str(v).replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    head = "".join(f"{k}: {clean(v)}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + head.encode() + b"Content-Length: %d\r\n\r\n" % len(payload) + payload + b"\r\n\r\n"


def read_records(frame: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, fields, payload) of each record in a decompressed frame."""
    at = 0
    restore = lambda v: v.replace("%0D", "\r").replace("%0A", "\n").replace("%25", "%")
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        lines = frame[at + len(VERSION):body - 4].decode().split("\r\n")
        fields = {k: restore(v) for k, v in (line.split(": ", 1) for line in lines)}
        end = body + int(fields["Content-Length"])
        yield at, fields, frame[body:end]
        at = end + 4


def _archive(folder: str, name: str, create: bool = False) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    if create:
        system.create_dir(path, recursive=True)
    return system, f"{path}/{name}"


def write_archives(pages: DataFrame, folder: str | None = None, frame_bytes: int = 1 << 20, dedup_bytes: int = 0) -> DataFrame:
    """Write one WARC 1.1 record per page into bundles and return their index.

    The html is the payload, in UTF-8; NULL counts as empty. Of the pages with equal
    payloads of at least ``dedup_bytes``, the one with the largest page_id is stored
    in full, the others become revisit records that refer to it; of repeated rows
    with that page_id each is stored in full. Records are gathered into independent
    frames of about ``frame_bytes``, and a footer gives the place of every frame.

    The index has page_id, archive, frame, offset and length, the last two inside the
    decompressed frame. A bundle's name is new for each attempt of a task and the
    index names only bundles of finished tasks, so repeated tasks do no harm.
    ``folder`` must be one that all executors reach; the default is a new one in the
    session's checkpoint folder.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or fresh_folder(spark, "archives")
    body = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    body = body.withColumn("digest", F.sha2("payload", 256))
    same = (body.filter(F.octet_length("payload") >= dedup_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("times")).filter("times > 1").drop("times"))
    rows = join_groups(body, same, ["digest"], ["page_id"]).select("page_id", "url", "payload", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, frames, index, held, size = f"{uuid.uuid4().hex}.warc.zst", [], [], [], 0
        written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        packer, out = zstandard.ZstdCompressor(level=3, write_content_size=True), None

        def flush() -> None:
            whole = b"".join(held)
            packed = packer.compress(whole)
            out.write(packed)
            frames.append((len(packed), len(whole)))

        for batch in batches:
            for page, url, payload, original in zip(*batch.columns):
                page, url, payload, original = page.as_py(), url.as_py(), payload.as_py(), original.as_py()
                revisit = original is not None and original != page
                fields = {
                    "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                    "WARC-Date": written, "WARC-Profile": SAME_PAYLOAD if revisit else None,
                    "Content-Type": None if revisit else "text/html; charset=utf-8",
                    "WARC-Page-ID": page, "WARC-Target-URI": NO_URI if url is None else url, "WARC-Refers-To-Page-ID": original if revisit else None,
                    "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
                    "WARC-Payload-Length": len(payload)}
                record = warc_record(fields, b"" if revisit else payload)
                if out is None:
                    system, path = _archive(folder, name, create=True)
                    out = system.open_output_stream(path, compression=None)  # frames are compressed here, one by one
                if held and size + len(record) > frame_bytes:
                    flush()
                    held, size = [], 0
                index.append((page, name, len(frames), size, len(record)))
                held.append(record)
                size += len(record)
        if out is not None:
            flush()
            out.write(seek_table(frames))
            out.close()
            table = pa.table(dict(zip(("page_id", "name", "frame", "offset", "length"), map(list, zip(*index)))),
                             schema=pa.schema([("page_id", pa.int64()), ("name", pa.string()), ("frame", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())]))
            yield from table.to_batches()

    index = stored(rows.mapInArrow(write, "page_id long, name string, frame long, offset long, length long"))
    return index.select("page_id", F.concat(F.lit(f"{folder}/"), "name").alias("archive"), "frame", "offset", "length")


def read_archives(index: DataFrame) -> DataFrame:
    """Read back every frame that ``index`` names, each fetched on its own by its place in the footer.

    Returns page_id, url, record_type, refers_to, payload_digest, payload_bytes and
    payload (empty for revisits). Digest and length are those of the payload as read;
    for revisits, which hold none, those noted when the page was written.
    """
    ship_package(index.sparkSession)

    def measured(fields: dict[str, str], payload: bytes) -> tuple[str, int]:
        if fields["WARC-Type"] == "revisit":
            return fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"])
        return base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for archive, wanted in batch.groupby("archive")["frame"]:
                folder, _, name = archive.rpartition("/")
                system, path = _archive(folder, name)
                with system.open_input_file(path) as f:
                    frames = read_seek_table(f, f.size())
                    for k in sorted(wanted):
                        start, packed, whole = frames[k]
                        f.seek(start)
                        records = read_records(unpacker.decompress(f.read(packed), max_output_size=whole))
                        yield pd.DataFrame([(
                            int(h["WARC-Page-ID"]) if "WARC-Page-ID" in h else None, None if h["WARC-Target-URI"] == NO_URI else h["WARC-Target-URI"], h["WARC-Type"],
                            int(h["WARC-Refers-To-Page-ID"]) if "WARC-Refers-To-Page-ID" in h else None,
                            *measured(h, body), body) for _, h, body in records],
                            columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    # Frames are few and short to list but long to read, so they are dealt out by the bytes behind them.
    sizes = index.groupBy("archive", "frame").agg(F.sum("length").alias("bytes"))
    total = sizes.agg(F.count("*").alias("frames"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).first()
    tasks = max(total["bytes"] // READ_BYTES, min(total["frames"], int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))), 1)
    return sizes.select("archive", "frame").repartition(tasks, "archive", "frame").mapInPandas(read, "page_id long, url string, record_type string, refers_to long, "
                                    "payload_digest string, payload_bytes long, payload binary")


def read_record(archive: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Fetch one record by its index row, decompressing only its frame."""
    folder, _, name = archive.rpartition("/")
    system, path = _archive(folder, name)
    with system.open_input_file(path) as f:
        start, packed, whole = read_seek_table(f, f.size())[frame]
        f.seek(start)
        found = zstandard.ZstdDecompressor().decompress(f.read(packed), max_output_size=whole)[offset:offset + length]
    return next(read_records(found))[1:]
