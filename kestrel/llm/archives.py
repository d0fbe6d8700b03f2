"""Convert legacy ARC web archives to WARC files, and read WARC files back.

An ARC record is one header line, whose fields depend on the version of the
archive, followed by as many bytes as the line declares. The converter parses
both versions, then makes for every record the WARC fields that ARC lacks:
record id, ISO timestamp, record type and payload digest. Records whose payload
is equal are stored once, and the others become ``revisit`` records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.shared import make_folder, new_folder, output_file, stored
from kestrel.session import ship_package

#: Fields of a record's header line, by archive version.
ARC_FIELDS = {
    1: ("url", "ip_address", "archive_date", "content_type", "length"),
    2: ("url", "ip_address", "archive_date", "content_type", "result_code", "checksum", "location",
        "offset", "filename", "length"),
}
FILE_BYTES = 64_000_000
#: Bytes of a packed file that are unpacked at once.
PIECE_BYTES = 8 << 10


class ArcRecord(NamedTuple):
    url: str
    ip_address: str
    archive_date: str
    content_type: str
    block: bytes


def parse_arc(data: bytes) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file or of a part of one that starts with a version block.

    The version block (``filedesc://``) names the version in its body. URLs may
    hold spaces, so fields are counted from the right. Blank lines between
    records are skipped. A header line with too few fields, or a declared length
    beyond the data, is an error.
    """
    at, version = 0, 1
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].strip(b"\r")
        if not line:
            at = end + 1
            continue
        is_version_block = line.startswith(b"filedesc://")
        if is_version_block:
            version = int(data[end + 1:end + 8].split()[0])
        names = ARC_FIELDS[version]
        # The version block's own line has the fields of its version, or those of version 1.
        values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC version {version} header line: {line[:200]!r}")
        fields = dict(zip(names, values))
        start, at = end + 1, end + 1 + int(fields["length"])
        if at > len(data):
            raise ValueError(f"record of {fields['length']} bytes is cut short: {line[:200]!r}")
        if not is_version_block:
            yield ArcRecord(fields["url"], fields["ip_address"], fields["archive_date"], fields["content_type"], data[start:at])


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head, blank line included, and its payload; without a head all is payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    found = re.search(rb"\r?\n\r?\n", block)
    return (block, b"") if found is None else (block[:found.end()], block[found.end():])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_date(archive_date: str) -> str:
    """``yyyyMMddHHmmss`` as ISO 8601; missing digits count as the start of the period."""
    digits = (archive_date if archive_date.isdigit() else "")[:14]
    digits += "19700101000000"[len(digits):]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def record_uri(key: int | None, digest: str, date: str) -> str:
    """A record id that only depends on the record, so a repeated conversion gives the same id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{digest}/{date}')}>"


def warc_record(record: ArcRecord, key: int | None, responses: dict[str, dict]) -> bytes:
    """Build one WARC record: a revisit if ``responses`` names a record (key and date) for its payload's digest, else a response."""
    head, payload = split_http(record.block)
    digest, date = payload_digest(payload), warc_date(record.archive_date)
    response = responses.get(digest)
    revisit = response is not None
    block = head if revisit else record.block
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_uri(key, digest, date)),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"\s", "%20", record.url)),
        ("WARC-IP-Address", record.ip_address),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response" if head else record.content_type),
        ("Content-Length", str(len(block))),
        ("X-Payload-Length", str(len(payload))),
        ("X-Source-Key", "" if key is None else str(key)),
    ]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_uri(response["key"], digest, response["date"])), ("WARC-Refers-To-Date", response["date"]),
                   ("X-Refers-To-Key", str(response["key"]))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value or name == "X-Source-Key")
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def unpacked(data: bytes) -> Iterator[bytes]:
    """Yield each gzip member of a file unpacked, or what is not packed as it is.

    A member is fed piece by piece: the decompressor copies what follows a member, and that would be the rest of the file.
    """
    view, at = memoryview(data), 0
    while at < len(view):
        if view[at:at + 2] != b"\x1f\x8b":
            yield bytes(view[at:])
            return
        member, parts = zlib.decompressobj(31), []
        while not member.eof and at < len(view):
            piece = view[at:at + PIECE_BYTES]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(parts)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (names in lower case) and the block of every record of a plain or gzipped WARC file."""
    for plain in unpacked(data):
        at = 0
        while at < len(plain):
            end = plain.index(b"\r\n\r\n", at)
            lines = plain[at:end].decode().split("\r\n")
            fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
            start, at = end + 4, end + 4 + int(fields["content-length"])
            yield fields, plain[start:at]
            at += 4


def payload_keys(archives: DataFrame, key: str = "key", archive: str = "arc") -> DataFrame:
    """Digest and length of every ARC record's payload, and the record's date: key, digest, n_bytes, date."""
    ship_package(archives.sparkSession)

    def digests(batches):
        for batch in batches:
            keys, found, sizes, dates = [], [], [], []
            for k, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                for record in parse_arc(data.as_buffer().to_pybytes() if data.is_valid else b""):
                    payload = split_http(record.block)[1]
                    keys.append(k)
                    found.append(payload_digest(payload))
                    sizes.append(len(payload))
                    dates.append(warc_date(record.archive_date))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.string()), pa.array(sizes, pa.int64()), pa.array(dates, pa.string())],
                                             names=["key", "digest", "n_bytes", "date"])

    rows = archives.select(F.col(key).cast("long").alias("key"), F.col(archive).alias("arc"))
    return rows.mapInArrow(digests, "key long, digest string, n_bytes long, date string")


def revisits(payloads: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Payloads that another row with a larger key also has: key, digest and response (key and date).

    Payloads shorter than ``min_bytes`` are never revisits.
    """
    payloads = stored(payloads.filter((F.col("n_bytes") >= min_bytes) & F.col("key").isNotNull()), "payload-digests")
    # Stored first, so that the join below deals both sides out itself and can split a digest with very many copies.
    latest = stored(payloads.groupBy("digest", "n_bytes").agg(F.max(F.struct("key", "date")).alias("response"), F.min("key").alias("least"))
                    .filter("least < response.key").drop("least"), "payload-responses")
    return payloads.join(latest, ["digest", "n_bytes"]).filter("key < response.key").select("key", "digest", "response").distinct()


def convert_archives(archives: DataFrame, key: str = "key", archive: str = "arc", min_revisit_bytes: int = 0,
                     folder: str | None = None) -> str:
    """Convert ARC records to gzipped WARC files and return their folder.

    ``archives`` has one ARC record (with or without a version block) per row and
    a whole-number key. Of records with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the largest key keeps the payload;
    the others refer to it. A null archive gives no record. A record with a null
    key is always a response. Rows with equal keys and payloads all become
    records of the same type. An empty table gives a folder with no records.
    Other columns are ignored.
    """
    spark = archives.sparkSession
    folder = folder or new_folder(spark, "warc")
    make_folder(folder)
    # One row per key, as a key may have several archives, and an archive several records.
    links = revisits(payload_keys(archives, key, archive), min_revisit_bytes).groupBy("key").agg(F.collect_list(F.struct("digest", "response")).alias("responses"))
    links = stored(links, "revisits")
    rows = archives.select(F.col(key).cast("long").alias("key"), F.col(archive).alias("arc")).join(links, "key", "left")

    def write(batches):
        part, files, total = TaskContext.get().partitionId(), 0, 0
        pending: list[bytes] = []

        def flush():
            nonlocal files, pending
            with output_file(folder, f"part-{part:05d}-{files:04d}.warc.gz") as sink:
                for chunk in pending:
                    sink.write(chunk)
            files, pending = files + 1, []

        held = 0
        for batch in batches:
            for k, data, links in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                responses = {x["digest"]: x["response"] for x in links or []}
                for record in parse_arc(data.as_buffer().to_pybytes() if data.is_valid else b""):
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    pending.append(packer.compress(warc_record(record, k, responses)) + packer.flush())
                    held, total = held + len(pending[-1]), total + 1
                    if held >= FILE_BYTES:
                        flush()
                        held = 0
        if pending or not files:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([total], pa.int64())], names=["part", "records"])

    # Sorted, so that a repeated task cuts its files at the same records.
    written = rows.select("key", "arc", "responses").sortWithinPartitions("key")
    stored(written.mapInArrow(write, "part long, records long"), "warc-manifest")
    return folder


def read_archives(spark, folder: str) -> DataFrame:
    """Read the records of all WARC files in ``folder``.

    Returns key, uri, record_type, payload_digest, payload_bytes, refers_to and
    payload (null for revisits). A response whose payload does not match its
    digest is an error.
    """
    ship_package(spark)
    schema = ("key long, uri string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to long, payload binary")

    def read(batches):
        for batch in batches:
            for data in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_warc(data.as_buffer().to_pybytes()):
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    payload = split_http(block)[1] if fields["warc-type"] == "response" else None
                    if payload is not None and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {fields['warc-record-id']}")
                    number = lambda name: int(fields[name]) if fields.get(name) else None
                    rows.append((number("x-source-key"), fields.get("warc-target-uri"), fields["warc-type"], digest,
                                 number("x-payload-length"), number("x-refers-to-key"), payload))
                    held += len(block)
                    if held > 16_000_000:
                        yield _rows(rows)
                        rows, held = [], 0
                yield _rows(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(read, schema)


_RECORD = pa.schema([("key", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in _RECORD]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RECORD)], schema=_RECORD)


def archived_records(archives: DataFrame, key: str = "key", archive: str = "arc") -> DataFrame:
    """Convert ARC records, read the WARC files back and return one row per record without its payload."""
    folder = convert_archives(archives, key, archive)
    return read_archives(archives.sparkSession, folder).drop("payload")
