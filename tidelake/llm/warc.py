"""Writing web pages to WARC archives and reading them back.

Pages with equal payloads share one ``response`` record; the others become
``revisit`` records that refer to it.  Responses use chunked transfer framing,
and a record block longer than SEGMENT_BYTES continues in further records,
which may lie in other files.  Reading groups segments by their origin, orders
them by segment number, verifies the total length and removes the framing.

Spark's text sink writes the archives: a row is one record, and the blank
lines that end a record are the line separator.  So archives go wherever
Spark can write, and a failed task leaves nothing behind.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import fresh_dir

# Tasks carry this module's code, so executors need pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of a record block, of a transfer chunk, and records in a file: no archive exceeds 64 MiB by much.
SEGMENT_BYTES, CHUNK_BYTES, FILE_RECORDS = 1 << 16, 1 << 13, 1 << 10
END = b"\r\n\r\n"
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_FIELDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "segment int, origin_id string, total_length long, block binary")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write digests: 20 bits at a time."""
    hexed = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), HEX_DIGITS, BASE32_DIGITS)


def _header(kind: str, record_id: str, block: bytes, fields: dict[str, object]) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>"} | {k: v for k, v in fields.items() if v is not None}
    lines = "".join(f"{k}: {v}\r\n" for k, v in named.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Removes chunked transfer framing; raises ValueError where it is broken."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        length = int(body[at:line].split(b";")[0], 16)
        if not length:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + length])
        at = line + 2 + length
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a transfer chunk has another length than it says")
        at += 2


def page_records(record_id: str, url: str | None, payload: bytes, digest: str, original: str | None) -> list[bytes]:
    """The records of one page, without the blank lines that end them."""
    url = re.sub(r"[\r\n]+", " ", url) if url else None
    fields = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    if original is not None:
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
        return [_header("revisit", record_id, head, fields | {
            "WARC-Refers-To": f"<{original}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"})]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_header("response", record_id, block, fields)]
    cut = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    records = [_header("response", record_id, cut[0], fields | {"WARC-Segment-Number": 1})]
    for n, part in enumerate(cut[1:], 2):
        records.append(_header("continuation", f"{record_id}:segment:{n}", part, {
            "WARC-Date": fields["WARC-Date"], "WARC-Segment-Number": n, "WARC-Segment-Origin-ID": f"<{record_id}>",
            "WARC-Segment-Total-Length": len(block) if n == len(cut) else None}))
    return records


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files in ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest page_id is the response.  A null html is an empty
    payload.  Rows equal in page_id, url and payload are one page; a page_id
    with several urls or payloads gives a record for each.  Other columns are
    ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # A page's digest decides on its record, so groups of copies meet as small rows only.
    pages = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    own_id = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                      F.hex(F.xxhash64("url", "digest")))
    first = (pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", own_id.alias("id"))).alias("first")))

    @F.pandas_udf("array<binary>")
    def records(ids: pd.Series, urls: pd.Series, payloads: pd.Series, digests: pd.Series, originals: pd.Series) -> pd.Series:
        return pd.Series([page_records(*row) for row in zip(ids, urls, payloads, digests, originals)], dtype=object)

    revisits = F.when(~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first.id"))
    rows = pages.join(first, "digest", "left").withColumn("own_id", own_id).withColumn("original", revisits)
    (rows.select(F.explode(records("own_id", "url", "payload", "digest", "original")).alias("record"))
     .select(F.col("record").cast("string")).write.option("lineSep", END.decode())
     .option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(folder))


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one uncompressed archive, as RECORD_FIELDS names them; ``segment`` is 0 for a record in one piece."""
    at = 0
    while at < len(data):
        head_end = data.index(END, at)
        fields = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
        start = head_end + len(END)
        end = start + int(fields["Content-Length"])
        if data[end:end + len(END)] != END:
            raise ValueError(f"record {fields['WARC-Record-ID']} has another length than it says")
        segment, total = fields.get("WARC-Segment-Number"), fields.get("WARC-Segment-Total-Length")
        record_id = fields["WARC-Record-ID"].strip("<>")
        yield (record_id, fields["WARC-Type"], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To", "").strip("<>") or None,
               fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, int(segment or 0),
               fields.get("WARC-Segment-Origin-ID", record_id).strip("<>"), int(total) if total else None, data[start:end])
        at = end + len(END)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit of the WARC files in ``folder``.

    Returns ``record_id, record_type, target_uri, refers_to, payload_digest,
    payload, payload_bytes``.  The payload of a response is whole and without
    transfer framing, and its digest is taken anew.  A revisit has no payload;
    digest and length come from its header.  A missing or short segment stops
    the job.
    """
    import gzip

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                yield pd.DataFrame(list(parse_archive(gzip.decompress(content))), columns=names).astype(
                    {"total_length": "Int64"})

    @F.pandas_udf("binary")
    def payloads(blocks: pd.Series) -> pd.Series:
        def payload(parts) -> bytes:
            head, _, body = b"".join(parts).partition(END)
            return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
        return pd.Series([payload(parts) for parts in blocks], dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    segments = files.mapInPandas(parse, RECORD_FIELDS)
    named = {name: F.max(F.when(F.col("segment") <= 1, F.col(name))).alias(name)
             for name in ("record_type", "target_uri", "refers_to", "payload_digest")}
    # A group is one page, so its size is bounded by the page's.
    whole = (segments.groupBy(F.col("origin_id").alias("record_id"))
             .agg(*named.values(), F.max("total_length").alias("total_length"), F.max("segment").alias("last_segment"),
                  F.array_distinct(F.sort_array(F.collect_list(F.struct("segment", "block")))).alias("parts")))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + F.octet_length(part["block"]))
    # Only the last segment states the total length, so without one the end is missing.
    complete = (F.size("parts") == F.greatest("last_segment", F.lit(1))) & (
        (F.col("last_segment") == 0) | F.coalesce(F.col("total_length") == length, F.lit(False)))
    blocks = F.when(complete, F.col("parts.block")).otherwise(F.raise_error(
        F.concat(F.lit("record is incomplete: "), "record_id")))
    read = whole.withColumn("payload", payloads(blocks))
    revisit = F.col("record_type") == "revisit"
    stated = F.regexp_extract(F.element_at("parts.block", 1).cast("string"), r"(?i)content-length: (\d+)", 1).cast("long")
    return read.select(
        "record_id", "record_type", "target_uri", "refers_to",
        F.when(revisit, F.col("payload_digest")).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.when(~revisit, F.col("payload")).alias("payload"),
        F.when(revisit, stated).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and tells how each page is stored."""
    folder = fresh_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    page_id = lambda record: F.nullif(F.split_part(record, F.lit(":"), F.lit(3)), F.lit("")).cast("long")
    return read_archives(spark, folder).select(
        page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id(F.col("refers_to")).alias("refers_to"), "target_uri")
