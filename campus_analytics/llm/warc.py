"""Web archives (WARC) compressed with Zstandard dictionaries.

Every task writes one archive file. It trains a dictionary on its first records
(too few or too small ones serve as the dictionary themselves) and puts it in a skippable frame at the start of the file; every record is a
frame of its own, so a reader can start at any record. Pages with equal payloads
are stored once: the page with the largest page_id is the response, the others
are revisit records that refer to it.

Spark's text writer commits the files, so a lost executor leaves no half-written
archive. The writer needs a separator between rows; an empty skippable frame
serves as one, which readers of the format pass over.

Defined results for odd input: a null html is an empty payload; a null url gives
an empty target address; rows that repeat a page_id are separate records; a null
page_id is written as such and never referred to unless no copy has an id; an
empty table gives no records; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import string
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.tables import PAGES, run_folder
from campus_analytics.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 4 << 20  # records from which a file's dictionary is made
BATCH_BYTES = 1 << 20     # compressed records that go to the writer at a time
LEVEL = 3

# An empty skippable frame; all its bytes are ASCII.
BETWEEN_ROWS = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def record(page_id: int | None, url: str | None, payload: bytes, is_revisit: bool, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its page but no payload."""
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode("ascii")
    if not is_revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if is_revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _urn(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records; where they do not suffice for training, it is made of their text."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 10), records)
    except (zstandard.ZstdError, ValueError):
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one file."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    dictionary = _dictionary(first)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    for source in (first, records):
        for r in source:
            yield compressor.compress(r)


def write_archives(pages: DataFrame, path: str, least_payload: int = 0, date: str | None = None) -> None:
    """Archive rows of page_id, url and html under ``path``.

    Of pages with equal payloads of at least ``least_payload`` bytes, only the
    one with the largest page_id keeps its payload.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = rows.where(F.length("payload") >= least_payload).select("page_id", F.sha2("payload", 256).alias("digest"))
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (digests.join(groups.where("n > 1"), "digest")
                .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .select(F.col("page_id").alias("again"), F.col("digest").alias("again_digest"), "refers_to").distinct())
    rows = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("again"))
                     & (F.sha2("payload", 256) == F.col("again_digest")), "left")
    rows = rows.select("page_id", "url", "payload", F.col("again_digest").isNotNull().alias("is_revisit"), "refers_to")

    def archived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda x: None if pd.isna(x) else int(x)
        records = (record(number(p), u, bytes(b), r, number(to), date) for batch in batches
                   for p, u, b, r, to in batch.itertuples(index=False, name=None))
        waiting, size = [], 0
        for frame in _archive(records):
            waiting.append(frame)
            size += len(frame)
            if size >= BATCH_BYTES:
                yield pd.DataFrame({"frame": waiting})
                waiting, size = [], 0
        yield pd.DataFrame({"frame": waiting})

    frames = rows.mapInPandas(archived, "frame binary")
    # The cast keeps the bytes as they are, and so does the text writer.
    frames.select(F.col("frame").cast("string")).write.option("lineSep", BETWEEN_ROWS).text(path)


def _frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame at ``start`` ends: its header, blocks and checksum."""
    at = start + zstandard.frame_header_size(data[start:start + 18])
    last = False
    while not last:
        head = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * (data[start + 4] >> 2 & 1)


def records_of(archive: bytes) -> Iterator[bytes]:
    """The records of one archive file."""
    data, at = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack("<II", data[at:at + 8])
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(bytes(data[at + 8:at + 8 + size])))
            at += 8 + size
        else:
            end = _frame_end(data, at)
            yield decompressor.decompress(data[at:end])
            at = end


def parse_record(data: bytes) -> dict:
    """The columns of ``RECORDS``; length and digest of a response come from its payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    is_revisit = fields["WARC-Type"] == "revisit"
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not is_revisit and (len(payload), payload_digest(payload)) != (length, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"], "payload_digest": digest, "payload_bytes": length,
        "refers_to": _page_id(fields["WARC-Refers-To"]) if is_revisit else None,
        "payload": None if is_revisit else payload,
    }


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``. A file is read by one task."""

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for data in records_of(archive):
                    rows.append(parse_record(data))
                    size += len(data) if with_payload else 200
                    if not with_payload:
                        rows[-1]["payload"] = None
                    if size >= TRAINING_BYTES:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(parsed, RECORDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and describe the records as read back from the archives."""
    path = f"{run_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, data_dir, PAGES), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
