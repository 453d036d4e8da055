"""WARC archives with one shared compression dictionary, written and read by Spark.

Each archive opens with a skippable Zstandard frame that holds a dictionary built from sampled records;
every record is a frame of its own compressed with it, so any record can be read alone and small pages
still compress well. An archive is closed once it has a given size, because a reader takes it whole. Archives go
through Spark's text writer, which commits whole tasks to any file system; what it puts behind each archive is an empty
skippable frame, which readers pass over.
Pages whose payload another record holds are written as revisits that refer to it.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import read_table, sampled
from marketlens.session import new_work_dir

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the frame that holds the dictionary
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")  # an empty skippable frame
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
          "refers_to long, payload binary")


def build_dictionary(pages: DataFrame, date: str, max_records: int = 1000, max_record_bytes: int = 1 << 16,
                     size: int = 1 << 16) -> bytes:
    """A dictionary from at most about ``max_records`` sampled records, headers included, none with a payload above ``max_record_bytes``.

    Too few or too uniform samples for training are strung together instead; without any it is empty.
    """
    share = min(1.0, max_records / max(pages.count(), 1))
    short = pages.where(sampled(F.col("page_id"), share) & (F.octet_length("html") <= max_record_bytes))
    payload = F.col("html").cast("binary")
    samples = [record(*row, None, date) for row in short.select("page_id", "url", payload, F.sha1(payload)).collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages with ``payload``, ``digest`` and ``refers_to``, the page that holds the same payload.

    Of equal payloads of at least ``min_bytes`` the page with the largest id is the original. Payload
    digests that occur once never meet the join's other side, and a payload that a great many pages share is
    one row there, so its pages can be split over tasks.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (pages.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
              .select(F.col("digest").alias("key"), "original"))
    key = F.when(F.octet_length("payload") >= min_bytes, F.col("digest")).otherwise(
        F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return pages.withColumn("key", key).join(shared, "key", "left").select(
        "page_id", "url", "payload", "digest", other.alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response or revisit record. A revisit has the page's headers but not its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    block = http if refers_to is not None else http + payload
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, archive_bytes: int = 1 << 25) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) under ``path``, in archives closed at ``archive_bytes`` bytes."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary(pages, date)
    opening = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary

    def archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        frames, size = [opening], 0
        for batch in batches:
            rows = batch.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object).where(lambda b: b.notna(), None)
            for row in rows.itertuples(index=False):
                frames.append(compressor.compress(record(*row, date)))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"archive": [b"".join(frames)]})
                    frames, size = [opening], 0
        if size:
            yield pd.DataFrame({"archive": [b"".join(frames)]})

    (with_originals(pages, min_revisit_bytes).mapInPandas(archives, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(path))


def records_of(archive: bytes, payloads: bool = True) -> Iterator[tuple]:
    """The records of one archive as ``RECORD`` lists them; sizes and digests are those of the full payload."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no leading dictionary frame")
    shared = zstandard.ZstdCompressionDict(archive[8:8 + size]) if size else None
    reader = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(io.BytesIO(archive), read_across_frames=True)
    with io.BufferedReader(reader, 1 << 16) as stream:
        while stream.readline():
            fields = _fields(stream)
            block = stream.read(int(fields["content-length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = fields["warc-type"] == "revisit"
            length = int(http.rpartition(b":")[2]) if revisit else len(payload)
            digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1(payload).hexdigest()
            yield (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], length, digest,
                   _page(fields["warc-refers-to"]) if revisit else None, payload if payloads and not revisit else None)


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path``; ``payload`` is null for revisits, or everywhere if not wanted."""
    names = [field.split()[0] for field in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = pd.DataFrame(records_of(archive, payloads), columns=names)
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").where("length(content) > 0").mapInPandas(parse, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives in a fresh work folder and list the records read back from them.

    A null page has an empty payload. Repeated rows get a record each; an empty table gives no rows.
    """
    path = f"{new_work_dir(spark, 'warc')}/archives"
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path, payloads=False).drop("payload")
