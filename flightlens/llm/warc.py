"""Web archives: writing WARC files, making them seekable, and reading them back.

Crawlers and generic writers often leave a WARC file as one gzip stream, which
can only be read from its start. ``normalise_archives`` inflates such a stream
once and rewrites every record as a gzip member of its own, with an index of
offsets beside each file, so that later jobs read single records or split a
file over many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
CHUNK = 1 << 20
INDEX_SCHEMA = "archive string, record_id string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, uri string, "
    "payload binary, payload_bytes bigint, payload_digest string"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers state it: five hex digits make four base32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per row of ``pages (page_id, url, html)``, as a string column ``value``.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, that with
    the largest id is a response and the others are revisits that refer to it,
    without the payload; smaller payloads are all responses. A NULL html is an
    empty payload, a NULL url leaves its header out, and rows without an id are
    always responses. Line breaks in a url are percent-encoded.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(body)
    page = pages.select("page_id", "url", body.alias("body"), F.unhex(F.sha1(body)).alias("sha"), size.alias("size"))
    owners = (
        page.where((F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull())
        .groupBy(F.col("sha").alias("owner_sha"))
        .agg(F.max("page_id").alias("owner"), F.min("page_id").alias("least"))
        .where(F.col("least") < F.col("owner"))
        .select("owner_sha", "owner")
    )
    told = page.join(owners, F.col("sha") == F.col("owner_sha"), "left")
    revisit = F.coalesce((F.col("size") >= min_revisit_bytes) & (F.col("page_id") < F.col("owner")), F.lit(False))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END)
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("owner"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("body"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    return told.select(F.concat(header, F.lit(END), block).alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Writes ``value`` to one gzip stream per task, lightly compressed; every record ends with two line breaks."""
    records.write.option("lineSep", END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def _open(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class _Stream:
    """The bytes behind a gzip file of any number of members, inflated as they are asked for."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.inflate, self.held, self.raw = file, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        if self.inflate.eof:
            self.raw, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
        self.raw = self.raw or self.file.read(CHUNK)
        if not self.raw:
            return False
        self.held += self.inflate.decompress(self.raw, CHUNK)
        self.raw = self.inflate.unconsumed_tail
        return True

    def through(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; what is left if it never comes."""
        seen = 0
        while (at := self.held.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.held)
            if not self._more():
                return self.take(len(self.held))
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        parts, missing = [], n
        while missing > 0:
            part = self.held[:missing]
            parts.append(part)
            missing -= len(part)
            self.held = self.held[len(part) :]
            if missing and not self.held and not self._more():
                raise EOFError("the archive ends inside a record")
        return b"".join(parts)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def _records(stream: _Stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of each record."""
    while header := stream.through(END.encode()):
        if header.strip():
            fields = _fields(header)
            yield fields, header + stream.take(int(fields["content-length"]) + len(END))


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 3) -> DataFrame:
    """Rewrites each gzip file in ``source`` to ``target`` record by record and returns the offset index.

    A file is one task's work and streams through it: memory holds one record. Each
    output file appears under its name only when complete, with its index
    (``<file>.idx``, a JSON row per record) beside it, so a lost task is simply run
    again. ``target`` must be a folder that all tasks reach. ``level`` is gzip's. No files give no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files = files.repartition(max(1, len(files.inputFiles())))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _open(target)
        fs.create_dir(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = _open(path)
            archive = re.sub(r"(\.txt|\.warc)?\.gz$", ".warc.gz", name.rsplit("/", 1)[1])
            attempt, index, offset = f"{folder}/.{archive}.{uuid.uuid4().hex}", [], 0
            with store.open_input_stream(name, compression=None) as file, fs.open_output_stream(
                attempt, compression=None
            ) as out:
                for fields, record in _records(_Stream(file)):
                    gzip = zlib.compressobj(level, zlib.DEFLATED, 31)
                    member = gzip.compress(record) + gzip.flush()
                    out.write(member)
                    index.append((archive, fields.get("warc-record-id"), offset, len(member)))
                    offset += len(member)
            with fs.open_output_stream(f"{attempt}.idx", compression=None) as out:
                for row in index:
                    out.write(json.dumps(dict(zip(("archive", "record_id", "offset", "length"), row))).encode() + b"\n")
            fs.move(attempt, f"{folder}/{archive}")
            fs.move(f"{attempt}.idx", f"{folder}/{archive}.idx")
            yield pa.RecordBatch.from_pydict({"archive": [archive], "records": [len(index)], "bytes": [offset]})

    written = files.mapInArrow(rewrite, "archive string, records bigint, bytes bigint")
    written.write.format("noop").mode("overwrite").save()
    return spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.idx").json(target)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read from ``folder`` member by member (see ``RECORD_SCHEMA``).

    ``payload_bytes`` and ``payload_digest`` are those of the full payload: computed
    from it for responses, taken from the headers for revisits, which have none.
    A response whose digest header disagrees with its payload is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        opened, file = None, None
        for batch in batches:
            rows = []
            for archive, _, offset, length in zip(*[c.to_pylist() for c in batch.columns]):
                if archive != opened:
                    opened, file = archive, fs.open_input_file(f"{root}/{archive}")
                header, _, rest = zlib.decompress(file.read_at(length, offset), 31).partition(END.encode())
                fields = _fields(header)
                http, _, payload = rest[: int(fields["content-length"])].partition(END.encode())
                digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), len(payload)
                if fields["warc-type"] == "revisit":
                    size = int(_fields(http)["content-length"])
                elif digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"{archive}, offset {offset}: the payload does not match its digest")
                refers = fields.get("warc-refers-to")
                uri = fields.get("warc-target-uri")
                rows.append((fields["warc-record-id"], fields["warc-type"], refers, uri, payload, size, digest))
            if rows:
                types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
                names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return index.select("archive", "record_id", "offset", "length").mapInArrow(read, RECORD_SCHEMA)
