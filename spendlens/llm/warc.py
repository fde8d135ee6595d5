"""Web archives in which repeated payloads are stored once.

Records are written through Spark's text writer: a record's header block and
payload are one row, and the writer ends each row with the empty lines that
close a record.  The archives are plain WARC 1.1 under whole-file gzip, in any
file system that Spark reaches.  Reading follows the length that each record
declares, so payloads may hold any text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.storage import written

END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bitmaps of 4 KB that mark repeated digests: 16 MB in all, whatever the input.
MARK_BLOCKS = 4096
_BLOCK_BITS = 32768
_FIELDS = ["record_type", "page_id", "url", "payload_digest", "payload_bytes", "refers_to"]


def _records(pages: DataFrame, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "page_id", "url", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1(F.col("payload").cast("binary")).alias("payload_digest")
    )


def _headers(records: DataFrame) -> DataFrame:
    """The records without their payloads; ``copies`` counts rows repeated exactly."""
    return records.groupBy("payload_digest", "payload_bytes", "page_id", "url").agg(F.count(F.lit(1)).alias("copies"))


def _repeated(headers: DataFrame) -> DataFrame:
    """Digests of more than one record, with the page that keeps the payload."""
    return (
        headers.groupBy("payload_digest")
        .agg(F.max(F.struct("page_id", "url")).alias("original"), F.sum("copies").alias("records"))
        .where("records > 1")
    )


def _marked(records: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``marked``: false only for records whose digest is surely not in ``repeated``.

    The digests set bits in at most ``MARK_BLOCKS`` bitmaps of 4 KB, which every
    task holds, so no record moves for the test.
    """
    place = lambda: F.pmod(F.xxhash64("payload_digest"), F.lit(MARK_BLOCKS * _BLOCK_BITS))
    block = lambda: F.floor(place() / _BLOCK_BITS).cast("int").alias("block")
    bit = lambda: (place() % _BLOCK_BITS).cast("int")
    bitmaps = repeated.select(block(), bit().alias("bit")).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit() / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, bit() % 8) == 1, F.lit(False))
    return records.withColumn("block", block()).join(F.broadcast(bitmaps), "block", "left").withColumn("marked", marked).drop("block", "bits")


def resolve_revisits(
    pages: DataFrame, least_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Turn pages into archive records that store every repeated payload once.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    largest id (then url) becomes the response and all others become revisits
    of it; smaller payloads are all responses.  Only headers are shuffled to
    find the repeated digests; then one payload per repeated digest and task
    moves, and all other payloads stay where they are.  A null payload is empty,
    a null id sorts first, and rows repeated exactly are one record each.
    """
    records = _records(pages, id_col, url_col, payload_col)
    large = F.col("payload_bytes") >= least_bytes
    headers = written(_headers(records.where(large)), "page-headers")
    repeated = written(_repeated(headers), "repeated-digests")
    marked = _marked(records, repeated)
    candidates = large & F.col("marked")
    originals = marked.where(candidates).groupBy("payload_digest", "payload_bytes").agg(
        F.max(F.struct("page_id", "url", "payload")).alias("kept")
    )
    identity = F.struct("page_id", "url")
    revisits = (
        headers.join(repeated, "payload_digest")
        .withColumn("copies", F.col("copies") - F.when(identity.eqNullSafe(F.col("original")), 1).otherwise(0))
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    )
    none = F.lit(None).cast(records.schema["page_id"].dataType).alias("refers_to")
    response = F.lit("response").alias("record_type")
    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest"]
    return (
        marked.where(~candidates).select(response, *columns, none)
        .unionByName(originals.select(response, "kept.*", "payload_bytes", "payload_digest", none))
        .unionByName(
            revisits.select(F.lit("revisit").alias("record_type"), "page_id", "url", F.lit("").alias("payload"), "payload_bytes", "payload_digest", F.col("original.page_id").alias("refers_to"))
        )
    )


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"\r\n{name}: "), value)).otherwise("")


def write_archives(records: DataFrame, path: str) -> None:
    """Write records with fresh headers as WARC files, one for each task.

    A response is stored as an HTTP message: a short header block, then the
    payload.  Digest and page length are those of the payload alone.  The files
    are always gzip, which Spark reads whole; it would split plain ones within
    a record.
    """
    text = lambda name: F.regexp_replace(F.col(name).cast("string"), r"[\r\n]+", " ")
    stamp = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    revisit = F.col("record_type") == "revisit"
    message = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(END_OF_RECORD),
        F.col("payload"),
    )
    value = F.concat(
        F.lit("WARC/1.1"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        _header("WARC-Date", stamp),
        _header("WARC-Target-URI", text("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.upper("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("X-Page-ID", text("page_id")),
        _header("X-Refers-To-Page-ID", F.when(revisit, text("refers_to"))),
        _header("Content-Type", F.when(~revisit, F.lit("application/http; msgtype=response"))),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(END_OF_RECORD),
        F.col("block"),
    )
    records = records.withColumn("block", F.when(revisit, F.lit("")).otherwise(message))
    records.select(value.alias("value")).write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(path)


class _Reader:
    """Cuts a stream of bytes into records by the lengths that they declare."""

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.size = 0
        self.needed = 0

    def feed(self, data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
        if not self.parts:
            # Line ends that a payload closes with can be left over between records.
            data = data.lstrip(b"\r\n")
            if not data:
                return
        self.parts.append(data)
        self.size += len(data)
        if self.size < self.needed:
            return
        held = b"".join(self.parts)
        headers, _, rest = held.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        self.needed = len(held) - len(rest) + length + len(END_OF_RECORD)
        if self.size >= self.needed:
            yield fields, rest[:length]
            left = held[self.needed :].lstrip(b"\r\n")
            self.parts, self.size, self.needed = [left] if left else [], len(left), 0


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read archives back: one row per record with its headers and payload.

    Digests and lengths of responses are those of the payload as read; a
    payload that differs from its stored digest raises an error.  Revisits have
    no payload of their own, so their ``payload_bytes`` is null.  Page ids are
    returned as text.
    """
    lines = spark.read.option("lineSep", END_OF_RECORD).text(path).select(F.col("value").cast("binary").alias("value"))
    end = END_OF_RECORD.encode()
    names = [*_FIELDS, "payload"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader()
        for batch in batches:
            rows = []
            for line in batch.column(0):
                for fields, block in reader.feed(line.as_py() + end):
                    payload = block.partition(end)[2]
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:").lower()
                    response = fields["WARC-Type"] != "revisit"
                    if response and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record: {fields['WARC-Record-ID']}")
                    rows.append(
                        (fields["WARC-Type"], fields.get("X-Page-ID"), fields.get("WARC-Target-URI"), digest, len(payload) if response else None, fields.get("X-Refers-To-Page-ID"), payload if response and payloads else None)
                    )
            kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        if reader.size:
            raise ValueError("an archive ends within a record")

    return lines.mapInArrow(run, "record_type string, page_id string, url string, payload_digest string, payload_bytes long, refers_to string, payload binary")


def archived_headers(archived: DataFrame) -> DataFrame:
    """Headers of all archived records, with each revisit's length taken from its original response."""
    headers = archived.drop("payload")
    revisits = headers.where("record_type = 'revisit'").drop("payload_bytes")
    originals = headers.where("record_type != 'revisit'")
    sought = originals.select("payload_digest", F.col("page_id").alias("refers_to"), "payload_bytes").distinct()
    same = (F.col("r.payload_digest") == F.col("o.payload_digest")) & F.col("r.refers_to").eqNullSafe(F.col("o.refers_to"))
    resolved = revisits.alias("r").join(sought.alias("o"), same).select("r.*", "o.payload_bytes")
    return originals.unionByName(resolved)
