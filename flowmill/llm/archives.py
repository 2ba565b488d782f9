"""Web archives: a deterministic, sharded WARC writer and its reader.

Pages are sorted by id and dealt to shards at ids chosen by a hash, so the same
pages always give the same files. Each record is a gzip member of its own, and a
shard goes on in a new file once its file has reached ``roll_bytes``. Headers and
digests are made anew from the payload. Of pages with equal payloads, the one with the smallest
id is stored and the others refer to it.

Files are written under a temporary name and renamed when complete. A task that runs twice writes the
same bytes, and readers open only files that the manifest lists.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.tables import map_arrow, record_batch
from flowmill.session import read_table, run_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4_000_000


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit record without the payload."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Payload-Length": len(payload),
        "Page-ID": "" if page_id is None else page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-ID": refers_to, "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record; a revisit has an empty payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


class _Files:
    """The files of one task, each renamed to its final name when it is complete."""

    def __init__(self, folder: str):
        self.store, self.folder = pa.fs.FileSystem.from_uri(folder)
        self.done, self.stream = [], None

    def open(self, shard: int, number: int) -> None:
        self.name = f"pages-{shard:06d}-{number:04d}.warc.gz"
        self.hidden = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
        self.stream, self.bytes, self.records = self.store.open_output_stream(self.hidden, compression=None), 0, 0

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.stream.write(packed)
        self.bytes += len(packed)
        self.records += 1

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.store.move(self.hidden, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.bytes))
            self.stream = None


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 64_000_000, roll_bytes: int = 16_000_000,
                   min_shared_bytes: int = 100, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files to ``folder`` and return the manifest.

    A null html is an empty payload. Payloads under ``min_shared_bytes`` are always stored. Pages without an id come
    last and are stored whole unless a page with an id has the same payload. Rows that repeat an id and a payload
    are stored once and then refer to themselves.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    total = digests.agg(F.count("*"), F.sum("size")).first()
    shards = max(1, (total[1] or 0) // shard_bytes)
    spacing = max(1, total[0] // shards)
    first_ids = sorted(r[0] for r in pages.where(F.pmod(F.xxhash64("page_id"), F.lit(spacing)) == 0).where(
        "page_id is not null").select("page_id").distinct().collect()) if shards > 1 else []

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(np.array(first_ids, dtype=np.int64), ids.fillna(2**63 - 1).astype("int64"), side="right")
        return pd.Series(found.astype(np.int32))

    shared = digests.where(F.col("size") >= min_shared_bytes)
    owners = shared.groupBy("digest").agg(F.min("page_id").alias("owner"), F.count("*").alias("pages")).where("pages > 1")
    notes = shared.join(owners, "digest").select("page_id", F.lit(0).alias("kind"), "digest", "owner",
                                                 F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("html"))
    rows = notes.distinct().unionByName(pages.select(
        "page_id", F.lit(1).alias("kind"), F.sha2(payload, 256).alias("digest"), F.lit(None).cast("bigint").alias("owner"),
        "url", payload.alias("html")))
    order = ["shard", F.col("page_id").asc_nulls_last(), "kind", "digest", "url"]
    rows = rows.withColumn("shard", shard_of("page_id")).repartitionByRange(len(first_ids) + 1, "shard").sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, shard, number, page, owner_of, stored = _Files(folder), None, 0, None, {}, set()
        for batch in batches:
            for row in zip(*(batch[c] for c in ("shard", "page_id", "kind", "digest", "owner", "url", "html"))):
                row_shard, page_id, kind, digest, owner, url, html = (v.as_py() for v in row)
                if page_id != page or row_shard != shard:
                    page, owner_of, stored = page_id, {}, set()
                if row_shard != shard:
                    files.close()
                    shard, number = row_shard, 0
                if kind == 0:
                    owner_of[digest] = owner
                    continue
                if files.stream and files.bytes >= roll_bytes:
                    files.close()
                    number += 1
                if not files.stream:
                    files.open(shard, number)
                owner = owner_of.get(digest)
                refers_to = None if owner == page_id and digest not in stored else owner
                stored.add(digest)
                files.add(make_record(page_id, url, html, refers_to, date))
        files.close()
        if files.done:
            name, records, size = map(list, zip(*files.done))
            yield record_batch(file=name, records=pa.array(records, pa.int64()), bytes=pa.array(size, pa.int64()))

    pa.fs.FileSystem.from_uri(folder)[0].create_dir(pa.fs.FileSystem.from_uri(folder)[1], recursive=True)
    map_arrow(rows, write, "file string, records bigint, bytes bigint").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[bytes]:
    """The gzip members of a stream, one at a time."""
    member, parts, data = zlib.decompressobj(31), [], stream.read(1 << 20)
    while data:
        parts.append(member.decompress(data))
        data = member.unused_data
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed files: page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to.

    The digest of a stored payload is computed again, and a payload that differs from its header fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = pa.fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            waiting, size = [], 0
            with store.open_input_stream(f"{inner}/{name}", compression=None) as stream:
                for record in _records(stream):
                    fields, payload = parse_record(record)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    stored = fields["WARC-Type"] == "response"
                    if stored and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                    waiting.append((int(fields["Page-ID"]) if fields["Page-ID"] else None, fields["WARC-Target-URI"],
                                    fields["WARC-Type"], payload if stored else None, int(fields["Payload-Length"]), digest,
                                    int(fields["Refers-To-Page-ID"]) if not stored else None))
                    size += len(payload) + 200
                    if size >= _BATCH_BYTES:
                        yield _rows(waiting)
                        waiting, size = [], 0
            if waiting:
                yield _rows(waiting)

    def _rows(waiting: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
        names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*waiting), kinds)], names=names)

    files = manifest.select("file").repartition(max(1, manifest.count()))
    return map_arrow(files, read, "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
                                  "payload_digest string, refers_to bigint")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table in the shared folder, read the archives back, and describe every record."""
    path = run_dir(spark, "archives")
    manifest = write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(manifest, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
