"""Dictionary-compressed WARC archives.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from the archive's own records. Every record follows as a frame of its
own, compressed with that dictionary, so that single records can be read and
small ones still shrink well. A payload that occurs again is stored once: its
other records are ``revisit`` records that refer to the one that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqintake.llm.frames import checkpointed, table
from seqintake.session import shared_dir
from seqintake.sinks.files import resolve

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def _record_id(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def _page_id(record_id: str) -> int | None:
    number = record_id[len("<urn:page:"):-1]
    return int(number) if number else None


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None, revisit: bool = False) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
             f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        lines += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from pieces spread evenly over the records; few or uniform records serve as it themselves."""
    step = max(1, len(records) // 1000)
    samples = [r[:8 * DICTIONARY_BYTES] for r in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], zstandard.DICT_TYPE_RAWCONTENT)


def packed(records: list[bytes]) -> bytes:
    """The bytes of an archive."""
    shared = dictionary(records)
    held = shared.as_bytes()
    compress = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(held)), held, *map(compress, records)])


def unpacked(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC header and block of every record of an archive, in order."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    held = zstandard.ZstdCompressionDict(archive[8:8 + size])
    body = zstandard.ZstdDecompressor(dict_data=held).stream_reader(
        io.BytesIO(memoryview(archive)[8 + size:]), read_across_frames=True)
    stream = io.BufferedReader(body, 1 << 20)
    while stream.readline():
        header = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        yield header, stream.read(int(header["Content-Length"]))
        stream.read(4)


def _write(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def close() -> pd.DataFrame:
            files, path = resolve(f"{folder}/{uuid.uuid4().hex}.warc.zst")
            files.create_dir(path.rpartition("/")[0], recursive=True)
            with files.open_output_stream(path, compression=None) as out:
                out.write(packed(records))
            return pd.DataFrame({"archive": [path.rpartition("/")[2]], "records": [len(records)]})

        records, size = [], 0
        for rows in batches:
            for row in rows.itertuples(index=False):
                payload = (row.html or "").encode()
                digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                revisit = not pd.isna(row.latest) and row.page_id != row.latest
                records.append(record(row.page_id, row.url, payload, digest, row.latest, revisit))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return ``archive, records``.

    Of rows with equal payloads the one with the largest id holds the payload,
    and so do rows that repeat that id; the others revisit it. Null pages have
    an empty payload. The returned table lists the archives that count: a task
    that was run again may have left others, which readers pass over.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    digests = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", digest.alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("latest"))
    return checkpointed(digests.join(latest, "digest").mapInPandas(_write(folder), "archive string, records long"))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for content in files["content"]:
            out = []
            for header, block in unpacked(content):
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = header["WARC-Type"] == "revisit"
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"the payload of {header['WARC-Record-ID']} does not match its digest")
                out.append((_page_id(header["WARC-Record-ID"]), header.get("WARC-Target-URI"), size, digest,
                            header["WARC-Type"], _page_id(header["WARC-Refers-To"]) if revisit else None,
                            None if revisit else payload))
            yield pd.DataFrame(out, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                             "refers_to", "payload"]).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, folder: str, archives: DataFrame | None = None) -> DataFrame:
    """The records below ``folder``, checked against their digests; of the listed ``archives`` only, if given.

    ``page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload``; a revisit has the size and digest of the payload it refers to,
    but a null ``payload``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst") \
        .schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    if archives is not None:
        files = files.join(archives.select("archive"), F.element_at(F.split("path", "/"), -1) == F.col("archive"), "left_semi")
    return files.select("content").mapInPandas(
        _read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, payload binary")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page of ``pages`` and read the archives back."""
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    pages = table(spark, tables_dir, "pages")
    archives = write_archives(pages, folder)
    if archives.isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return read_archives(spark, folder, archives).drop("payload", "url")
