"""Write captures as WARC archives that store each payload once, and read them back.

Only headers are compared: they meet by payload digest, where the capture of the smallest id
becomes the response and the others revisit it. A revisit record has no payload. Reading joins
it to its response again.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.common import stored

MIN_SHARED_BYTES = 100          # a smaller payload costs less than a reference to it
ARCHIVE_BYTES = 32 * 1024**2    # payload in one archive file, on average
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_duplicates(captures: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``id, payload_digest, payload_bytes, refers_to`` of each capture ``id, payload``.

    ``refers_to`` is null for responses. Only payloads of at least ``min_bytes`` are shared.
    """
    heads = stored(captures.select("id", F.sha2("payload", 256).alias("payload_digest"),
                                   F.octet_length("payload").cast("long").alias("payload_bytes")), "capture-headers")
    firsts = heads.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    known = firsts.where("n > 1").drop("n")
    same = heads.join(known, "payload_digest", "left")
    return same.select("id", "payload_digest", "payload_bytes",
                       F.when((F.col("payload_bytes") >= min_bytes) & (F.col("first") != F.col("id")), F.col("first")).alias("refers_to"))


def write_archives(captures: DataFrame, folder: str, *, id_col: str, url_col: str, payload_col: str,
                   min_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one record per capture to compressed archives in the new ``folder``.

    Ids are whole numbers. Null payloads are empty and null addresses blank; line ends in an
    address are percent-encoded. Captures repeated in all three columns are written once each.
    """
    rows = captures.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                           F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    heads = resolve_duplicates(rows, min_bytes)
    size = heads.agg(F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("payload_bytes"), F.lit(0)).alias("bytes")).first()
    per_file = max(1, size["records"] * ARCHIVE_BYTES // max(size["bytes"], ARCHIVE_BYTES))
    digest = F.sha2("payload", 256)
    links = heads.where("refers_to is not null").select("id", F.col("payload_digest").alias("digest"), "refers_to").distinct()
    placed = rows.withColumn("digest", digest).join(links, ["id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
             F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
             F.concat(F.lit("WARC-Target-URI: "), address), F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("refers_to"), F.lit(f">\r\nWARC-Profile: {PROFILE}"))),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)
    placed.select(record.alias("value")).write.option("maxRecordsPerFile", per_file).option("lineSep", END).option(
        "compression", "gzip").text(folder)


def _records(content: pa.BinaryScalar):
    """Headers (names in lower case) and block of each record of one archive, without holding it whole.

    Records may be compressed together or each on its own.
    """
    source, inflate, packed, data = pa.BufferReader(content.as_buffer()), None, b"", bytearray()

    def fill(n: int) -> bool:
        nonlocal inflate, packed
        while len(data) < n:
            packed = packed or source.read(1 << 16)
            if not packed:
                if inflate and not inflate.eof:
                    raise ValueError("the archive ends within its compressed data")
                return False
            if inflate is None or inflate.eof:
                inflate = zlib.decompressobj(31)
            data.extend(inflate.decompress(packed))
            packed = inflate.unused_data
        return True

    while fill(1):
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not fill(len(data) + 1):
                raise ValueError("the archive ends within the headers of a record")
        fields = {k.lower(): v for k, v in re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", data[:end].decode(errors="replace"))}
        start, size = end + 4, int(fields["content-length"])
        if not fill(start + size):
            raise ValueError("the archive ends within a record")
        fill(start + size + 4)
        yield fields, bytes(data[start:start + size])
        del data[:start + size + 4]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``id, url, record_type, digest, refers_to, payload`` of every response and revisit; revisits have no payload.

    Archives from other writers can be read too: their records have no ``id`` or ``refers_to``, as these are
    the numbers that :func:`write_archives` gives, and digests other than SHA-256 keep their prefix. Records
    of other types are passed over. An archive that ends too early fails the read.
    """
    def number(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:capture:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["id", "url", "record_type", "digest", "refers_to", "payload"]

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for f, block in _records(content):
                    kind = f["warc-type"]
                    if kind not in ("response", "revisit"):
                        continue
                    payload = block.partition(b"\r\n\r\n")[2] if f.get("content-type", "").startswith("application/http") else block
                    rows.append((number(f.get("warc-record-id")), f.get("warc-target-uri"), kind,
                                 f.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                                 number(f.get("warc-refers-to")), None if kind == "revisit" else payload))
                    held += len(payload)
                    if held > 4_000_000 or len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return archives.select("content").mapInArrow(parse, "id long, url string, record_type string, digest string, refers_to long, payload binary")


def payload_facts(records: DataFrame) -> DataFrame:
    """``id, payload_bytes, payload_digest, record_type, refers_to``, of the full payload for revisits too.

    A revisit is joined to the response that it refers to; one whose response is missing has
    a null size.
    """
    facts = stored(records.select("id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("bytes"),
                                  F.sha2("payload", 256).alias("own")), "archive-facts")
    originals = facts.where("record_type = 'response'").select(
        F.col("id").alias("refers_to"), F.col("own").alias("digest"), F.col("bytes").alias("full")).distinct()
    return facts.join(originals, ["refers_to", "digest"], "left").select(
        "id", F.coalesce("bytes", "full").alias("payload_bytes"), F.coalesce("own", "digest").alias("payload_digest"), "record_type", "refers_to")
