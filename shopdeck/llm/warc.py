"""WARC archives written by many tasks at once, and read back.

Records are range-sorted by page id into shards; each shard is written by one
task as gzip members, and rolls over to a new file when the compressed size is
reached. All headers and digests are made anew from the payload. A file is
written under a temporary name and renamed when complete, and only files in
the manifest, which Spark commits after all tasks, belong to the archive: a
lost or repeated task leaves nothing behind that a reader would see. Equal
pages give equal bytes for the same number of shards.

Folders are URIs that pyarrow can open (file, s3, gs, hdfs) from every
executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck.llm.frames import membership, partitions, possible_member, range_number, shared_folder

ROLL_BYTES = 1 << 30
NAMESPACE = "urn:page:"
MANIFEST = "file string, shard int, number int, records long, bytes long, sha1 string"
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and its path there."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder)


def digest(data: bytes) -> str:
    """Bare upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with HTTP headers only."""
    name = lambda key: f"<{NAMESPACE}{'' if key is None else key}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.insert(3, f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%!*()~[]' + chr(39))}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _File:
    """One archive file, invisible under its name until it is complete."""

    def __init__(self, folder: str, shard: int, number: int):
        self.system, path = open_folder(folder)
        self.shard, self.number, self.name = shard, number, f"pages-{shard:05d}-{number:05d}.warc.gz"
        self.final, self.temporary = f"{path}/{self.name}", f"{path}/_{self.name}.{uuid.uuid4().hex}"
        self.out, self.records, self.bytes, self.sha1 = self.system.open_output_stream(self.temporary), 0, 0, hashlib.sha1()

    def add(self, member: bytes) -> None:
        self.out.write(member)
        self.sha1.update(member)
        self.records += 1
        self.bytes += len(member)

    def commit(self) -> pa.RecordBatch:
        self.out.close()
        self.system.move(self.temporary, self.final)
        row = (self.name, self.shard, self.number, self.records, self.bytes, self.sha1.hexdigest())
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string()))],
            ["file", "shard", "number", "records", "bytes", "sha1"])


def write_archive(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, least_revisit: int = 0,
                  date: str = "1970-01-01T00:00:00Z", shards: int | None = None) -> None:
    """Write one record per row of `pages` (page_id, url, html) into a new folder.

    Of pages with equal payloads of at least `least_revisit` bytes, that with the
    largest page_id keeps the payload and the others refer to it. A null html is an
    empty payload; a null url has no target header. A row without page_id refers to
    a named one with the same payload, else it keeps its own. Repeats of the chosen
    row all keep the payload. Other columns are ignored.
    """
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("_sha1", F.sha1("html"))
    copies = (rows.where(F.octet_length("html") >= least_revisit).groupBy("_sha1")
              .agg(F.count("*").alias("n"), F.max("page_id").alias("chosen")).where("n > 1 and chosen is not null").drop("n"))
    number, _ = range_number(pages.select("page_id"), F.coalesce("page_id", F.lit(-(1 << 63))), shards or partitions(pages.sparkSession))
    # Only pages that may have copies are dealt out by digest; all others skip that shuffle.
    start = F.conv(F.substring("_sha1", 1, 15), 16, 10).cast("long")
    copied = possible_member(pages.sparkSession, membership(copies.select(start.alias("start")), "start"), start)
    rows = rows.withColumn("_copied", copied)
    alone = rows.where(~F.col("_copied")).withColumn("chosen", F.lit(None).cast("long"))
    rows = (rows.where("_copied").join(copies, "_sha1", "left").unionByName(alone)
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("chosen")), F.col("chosen")))
            .select(number.alias("shard"), "page_id", "url", "html", "refers_to", "_sha1"))

    def written(batches):
        file = None
        for batch in batches:
            for shard, page_id, url, html, refers_to in zip(*(batch[c] for c in ("shard", "page_id", "url", "html", "refers_to"))):
                shard = shard.as_py()
                if file and (file.shard != shard or file.bytes >= roll_bytes):
                    yield file.commit()
                    file = _File(folder, shard, file.number + 1 if file.shard == shard else 0)
                file = file or _File(folder, shard, 0)
                file.add(record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), refers_to.as_py(), date))
        if file:
            yield file.commit()

    ordered = rows.repartition(shards or partitions(pages.sparkSession), "shard").sortWithinPartitions("shard", "page_id", "_sha1", "url")
    ordered.drop("_sha1").mapInArrow(written, MANIFEST).write.parquet(f"{folder}/manifest")


def parsed(stream) -> Iterator[tuple]:
    """The records of one archive file, as (page_id, url, type, payload bytes, digest, refers_to, payload)."""
    number = lambda text: int(text.strip("<>").removeprefix(NAMESPACE)) if text and text.strip("<>") != NAMESPACE else None
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not the start of a record: {line[:40]!r}")
            head = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in iter(data.readline, b"\r\n"))
            block = data.read(int(head["Content-Length"]))
            data.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            size, sha1 = int(http.rpartition(b"Content-Length: ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:")
            if digest(block) != head["WARC-Block-Digest"].removeprefix("sha1:") or (
                    head["WARC-Type"] == "response" and (len(payload) != size or digest(payload) != sha1)):
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            yield (number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], size, sha1,
                   number(head.get("WARC-Refers-To")), payload if head["WARC-Type"] == "response" else None)


def read_archive(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """All records of an archive: page_id, url, record_type, payload_bytes, payload_digest
    (both of the full payload), refers_to and, if asked for, the payload (null for revisits)."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches):
        for batch in batches:
            for name in batch["file"].to_pylist():
                system, path = open_folder(folder)
                rows, size = [], 0
                with system.open_input_file(f"{path}/{name}") as stream:
                    for row in parsed(stream):
                        rows.append(row if payload else (*row[:-1], None))
                        size += len(row[-1] or b"") if payload else 100
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    found = files.select("file").repartition(partitions(spark), "file").mapInArrow(read, RECORD)
    return found if payload else found.drop("payload")


def warc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back from it."""
    folder = shared_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archive(spark, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
