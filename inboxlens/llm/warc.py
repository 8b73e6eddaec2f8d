"""Convert legacy ARC archives to WARC, and read WARC archives.

ARC records have a header line whose fields the archive's version block names, and a
declared length. Each becomes a WARC record with a made identifier, ISO time, type and
payload digest. A capture whose payload an earlier record holds becomes a revisit of it.
Each record is a gzip member of its own, so tools can read one by its place in the file.
Archives are read whole, one file at a time, so those written hold a bounded number of bytes.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.session import new_output_dir

#: Header fields of versions 1 and 2, for archives whose version block names none.
_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
_END = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
#: Payloads below this many bytes are always stored.
_LEAST_REVISIT = 100

#: A revisit of a record with the same payload.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARC = "url string, ip string, date string, mime string, headers string, payload binary"
_WARC = "record_type string, record_id string, refers_to string, url string, date string, digest string, payload_bytes long, headers string, payload binary"


def parse_arc(data: bytes) -> Iterator[tuple[str, str, str, str, str, bytes]]:
    """Records of one archive: url, ip, date, mime type, protocol headers, payload."""
    fields = _FIELDS["1"].split()
    at = 0
    while at < len(data):
        if data[at : at + 1] in b"\r\n":  # records are set apart by blank lines
            at += 1
            continue
        stop = data.index(b"\n", at)
        line = data[at:stop].decode("utf-8", "replace").rstrip("\r")
        about_file = line.startswith("filedesc:")
        names = _FIELDS["1"].split() if about_file and line.count(" ") == 4 else fields
        if about_file and line.count(" ") == 9:
            names = _FIELDS["2"].split()
        # A URL may hold spaces, so fields are counted from the right.
        record = dict(zip(names, line.rsplit(" ", len(names) - 1)))
        body = data[stop + 1 : stop + 1 + int(record["Archive-length"])]
        at = stop + 1 + int(record["Archive-length"])
        if about_file:
            lines = body.decode("utf-8", "replace").splitlines()
            version = lines[0].split(" ")[0] if lines else "1"
            fields = (lines[1] if len(lines) > 1 and lines[1] else _FIELDS.get(version, _FIELDS["1"])).split()
            continue
        headers, _, payload = body.partition(_END) if body.startswith(b"HTTP/") else (b"", b"", body)
        yield record["URL"], record["IP-address"], record["Archive-date"], record["Content-type"], headers.decode("utf-8", "replace"), payload


def parse_warc(data: bytes) -> Iterator[tuple[str, str, str | None, str, str, str, int, str, bytes]]:
    """Records of one archive, located by their declared lengths."""
    at = 0
    while at < len(data):
        stop = data.index(_END, at)
        lines = data[at:stop].decode("utf-8", "replace").split("\r\n")
        record = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        length = int(record["content-length"])
        headers, _, payload = data[stop + 4 : stop + 4 + length].partition(_END)
        at = stop + 4 + length + 4
        yield (
            record["warc-type"], record["warc-record-id"], record.get("warc-refers-to"), record["warc-target-uri"], record["warc-date"],
            record["warc-payload-digest"].removeprefix("sha256:"), int(record["warc-payload-length"]), headers.decode("utf-8", "replace"), payload,
        )


def _unzipped(data: bytes) -> bytes:
    """All members; a reader takes them one by one, where gzip.decompress copies the rest for each."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as members:
        return members.read()


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    schema = f"archive string, number long, {schema}"
    names = [field.split(" ")[0] for field in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = content.as_buffer().to_pybytes()
                rows, size = [], 0
                for number, row in enumerate(parse(_unzipped(data) if data[:2] == b"\x1f\x8b" else data)):
                    rows.append((path, number, *row))
                    size += len(row[-1])
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema=arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema=arrow)

    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(name, types[field.split(" ")[1]]) for name, field in zip(names, schema.split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder, plain or gzipped, of either version, with their file and number in it."""
    return _read(spark, path, parse_arc, _ARC)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files written by :func:`convert_arc`; a revisit has an empty payload."""
    return _read(spark, path, parse_warc, _WARC)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"\r\n{name}: "), value)


def _members(records: DataFrame) -> DataFrame:
    """Each record as a gzip member without its last byte, which is 0."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for record in batch.column("record"):
                member = gzip.compress(record.as_buffer(), mtime=0)
                if member[-1]:  # the length takes four bytes from 16 MB on; an empty member follows
                    member += gzip.compress(b"", mtime=0)
                members.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    return records.select("record").mapInArrow(compress, "value binary")


def convert_arc(records: DataFrame, order: Column, target: str | None = None, file_bytes: int = 64 << 20) -> str:
    """Write records of :func:`read_arc` as gzipped WARC files and return their folder.

    Of records with equal payloads of at least 100 bytes, the first by ``order`` (URL, date
    and place in the archives decide ties) is a response and the others are revisits that refer
    to it. Smaller payloads are always responses. A date that is no time of 14 digits becomes
    1970-01-01. The extension field WARC-Payload-Length keeps a revisit's full length.
    Files hold about ``file_bytes`` of payloads each, and their names end in .txt.
    """
    spark = records.sparkSession
    target = target or new_output_dir(spark, "warc")
    identity = F.sha2(F.concat_ws("\n", "archive", "number", "url", "date", F.sha2("payload", 256)), 256)
    urn = F.regexp_replace(identity, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "<urn:uuid:$1-$2-$3-$4-$5>")
    rows = records.select(
        "*", order.alias("order"), F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes"), urn.alias("record_id")
    )
    place = F.struct("order", "url", "date", "archive", "number", "record_id")
    payloads = new_output_dir(spark, "warc-payloads")
    rows.groupBy("digest", "bytes").agg(F.min(place).alias("first"), F.count("*").alias("n")).write.parquet(payloads)
    first = spark.read.parquet(payloads)
    files = -(-(first.agg(F.sum("bytes")).first()[0] or 0) // file_bytes) or 1  # a revisit holds no payload
    first = first.where((F.col("n") > 1) & (F.col("bytes") >= _LEAST_REVISIT)).select("digest", "first")
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(place != F.col("first"), F.lit(False)))
    # Text and a type without time zone, so that the session's clock changes shift nothing.
    time = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6")
    valid = F.col("date").rlike(r"^\d{14}$") & time.try_cast("timestamp_ntz").isNotNull()
    time = F.when(valid, time).otherwise("1970-01-01T00:00:00")
    block = F.concat(F.encode("headers", "UTF-8"), F.lit(_END), F.when(F.col("again"), F.lit(b"")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(F.col("again"), "revisit").otherwise("response"),
        _header("WARC-Record-ID", F.col("record_id")),
        F.when(F.col("again"), F.concat(_header("WARC-Refers-To", F.col("first.record_id")), _header("WARC-Profile", F.lit(_SAME_PAYLOAD)))).otherwise(""),
        _header("WARC-Date", F.concat(time, F.lit("Z"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n\r\n"),
    )
    whole = rows.withColumn("block", block).select(F.concat(F.encode(head, "UTF-8"), "block", F.lit(_END)).alias("record"))
    # The text writer's separator completes each member.
    members = _members(whole).repartition(files, F.xxhash64("value"))
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(target)
    return target


def captures(archive: DataFrame, key: Column) -> DataFrame:
    """One row per record of :func:`read_warc`: its key, payload facts, and the key it refers to.

    Digests and lengths of responses are computed from the payload that was read.
    """
    stored = F.col("record_type") == "response"
    rows = archive.select(
        key.alias("key"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        "record_id",
        F.col("refers_to").alias("response_id"),
    )
    responses = rows.where("record_type = 'response'").groupBy("record_id").agg(F.min("key").alias("refers_to"))
    return rows.drop("record_id").join(responses.withColumnRenamed("record_id", "response_id"), "response_id", "left").drop("response_id")
