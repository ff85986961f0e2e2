"""Web pages as WARC archives: a deterministic sharded writer and a reader.

Pages are sorted by key and cut into shards of about equal payload, so the
same pages give the same files on any cluster. One task writes a shard and
starts a new file when the compressed size reaches its limit. Of records with
equal payloads only the first holds it; the others refer to that record. Tasks
write under temporary names. Only when all shards are done do the files get
their final names, and the manifest, written last, makes them visible: a lost
task or a stopped run leaves nothing that a reader would take for an archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestcurate.sources.tables import fresh_dir, shared_dir

#: Compressed bytes after which a new file begins.
FILE_BYTES = 1 << 30
#: Payload bytes of a shard: so much that a large crawl has large files, and a small one still uses many tasks.
LEAST_SHARD, MOST_SHARD, SHARDS = 1 << 24, 1 << 32, 4096
#: Neighbouring rows that are counted together when shards are cut.
BLOCK_BITS = 8
RECORD_ID = "urn:record:"
WRITTEN = "name string, temporary string, records long, bytes long, sha256 string"
READ = ("name string, record_type string, record_id string, url string, refers_to string, "
        "payload binary, payload_bytes long, payload_digest string, intact boolean")


def base32_sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode("ascii")


def _headers(first: str, fields: list[tuple[str, object]]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8")


def _one_line(text: str | None) -> str | None:
    """A URL as a header value: white space and control characters are percent-encoded."""
    return None if text is None else "".join(quote(c) if c.isspace() or not c.isprintable() else c for c in text)


def record(key: str | None, url: str | None, date: str, payload: bytes, first: str | None, revisit: bool) -> bytes:
    """One WARC record, compressed on its own; a revisit names the record ``first`` and leaves out the payload."""
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if revisit else http + payload
    head = _headers("WARC/1.1", [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{RECORD_ID}{quote(key or '', safe='')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", _one_line(url)),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", f"<{RECORD_ID}{quote(first, safe='')}>" if revisit else None),
        ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"),
        ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ])
    return zlib.compress(head + block + b"\r\n\r\n", wbits=31)


class _Files:
    """The files of one shard, written one after the other under temporary names."""

    def __init__(self, folder: str, limit: int):
        self.store, self.root = FileSystem.from_uri(folder)
        self.limit, self.shard, self.part, self.out, self.done = limit, None, 0, None, []

    def add(self, shard: int, member: bytes) -> None:
        if shard != self.shard or self.size >= self.limit:
            self.close()
            self.part = self.part + 1 if shard == self.shard else 0
            self.shard, self.records, self.size, self.hash = shard, 0, 0, hashlib.sha256()
            self.name = f"pages-{shard:06}-{self.part:05}.warc.gz"
            self.temporary = f"{uuid.uuid4().hex}-{self.name}"
            self.out = self.store.open_output_stream(f"{self.root}/{self.temporary}", compression=None)
        self.out.write(member)
        self.hash.update(member)
        self.records, self.size = self.records + 1, self.size + len(member)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.done.append((self.name, self.temporary, self.records, self.size, self.hash.hexdigest()))
            self.out = None

    def finished(self) -> pd.DataFrame:
        done, self.done = self.done, []
        return pd.DataFrame(done, columns=["name", "temporary", "records", "bytes", "sha256"])


def _cuts(marks: DataFrame) -> list:
    """The first key of every shard but the first; ``marks`` has ``key`` and ``bytes``.

    A shard begins with the row before which a whole multiple of its size
    lies. Rows are sorted by range and their bytes summed by small blocks;
    only blocks in which a shard begins are then summed row by row. There are
    at most as many cuts as shards.
    """
    ordered = marks.select("key", "bytes").repartitionByRange("key", "bytes").sortWithinPartitions("key", "bytes").withColumn(
        "at", F.monotonically_increasing_id()).withColumn("block", F.shiftright("at", BLOCK_BITS)).checkpoint()
    blocks = ordered.groupBy("block").agg(F.min("key").alias("first"), F.sum("bytes").alias("held")).withColumn(
        "part", F.shiftright("block", 33 - BLOCK_BITS)).checkpoint()
    all_parts = Window.partitionBy(F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("held").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(all_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.sum("held").over(all_parts).alias("total"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    size = F.least(F.lit(MOST_SHARD), F.greatest(F.lit(LEAST_SHARD), F.expr(f"total div {SHARDS}"))).cast("long")
    placed = blocks.join(parts, "part").select(
        "block", "first", "held", (F.col("earlier") + F.coalesce(F.sum("held").over(inside), F.lit(0))).alias("before"), size.alias("size"))
    begins = placed.where(F.expr("(before + held) div size > before div size"))
    in_block = Window.partitionBy("block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    exact = ordered.join(begins, "block").select(
        "key", "size", (F.col("before") + F.coalesce(F.sum("bytes").over(in_block), F.lit(0))).alias("before"))
    shards = exact.union(placed.select("first", "size", "before")).groupBy(F.expr("before div size").alias("shard")).agg(F.min("key").alias("key"))
    return sorted({r["key"] for r in shards.where("shard > 0 and key is not null").collect()})


def _shard_of(key: Column, cuts: list) -> Column:
    """The shard that a key belongs to; a null key comes first."""
    if not cuts:
        return F.lit(0)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(cuts), keys.to_numpy(), side="right"), dtype="int32")

    return F.when(key.isNull(), 0).otherwise(place(F.coalesce(key, F.lit(cuts[0]))))


def write_archives(pages: DataFrame, folder: str, key: Column, url: Column, payload: Column, date: str,
                   least_revisit: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page into WARC files under ``folder``; return their manifest.

    Of pages with equal payloads of at least ``least_revisit`` bytes the one
    with the smallest ``key`` is the response, and the others are revisits of it.
    A key should be unique, as it names the record. Rows that repeat the smallest key
    are all responses; a page without a key is a revisit unless no page of its
    payload has one. A null payload is empty, a null URL is left out, and an empty table gives
    an empty manifest. A folder takes one set of archives.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    body = F.coalesce(payload.cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(key.alias("key"), url.alias("url"), body.alias("payload"))
    marks = rows.select("key", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("bytes")).checkpoint()
    cuts = _cuts(marks)
    first = marks.where(F.col("bytes") >= least_revisit).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null")
    revisits = marks.join(first.drop("copies"), "digest").where(~F.col("key").eqNullSafe(F.col("first")))
    # The note that a page is a revisit travels to the page's shard and stands just before it.
    notes = revisits.select("key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
                            F.col("first").cast("string").alias("first"), "digest")
    records = rows.select("*", F.lit(None).cast("string").alias("first"), F.sha1("payload").alias("digest")).unionByName(notes)
    dealt = records.withColumn("shard", _shard_of(F.col("key"), cuts)).repartitionById(len(cuts) + 1, F.col("shard")).sortWithinPartitions(
        "shard", "key", "digest", F.col("first").isNull())

    run = f"{folder.rstrip('/')}/unfinished-{uuid.uuid4().hex}"
    store, root = FileSystem.from_uri(run)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, noted = _Files(run, file_bytes), None
        for batch in batches:
            for shard, name, digest, first, address, content in zip(*(column.to_pylist() for column in batch.columns)):
                if first is not None:
                    noted = (name, digest, first)
                    continue
                revisit = noted is not None and noted[:2] == (name, digest)
                files.add(shard, record(name, address, date, content, noted[2] if revisit else None, revisit))
        files.close()
        yield pa.RecordBatch.from_pandas(files.finished(), preserve_index=False)

    written = fresh_dir(spark, "archives")
    dealt.select("shard", F.col("key").cast("string").alias("key"), "digest", "first", "url", "payload").mapInArrow(
        write, WRITTEN).write.parquet(written)

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, unfinished = FileSystem.from_uri(run)
        target = unfinished.rsplit("/", 1)[0]
        for batch in batches:
            for name, temporary in zip(batch["name"], batch["temporary"]):
                if files.get_file_info(f"{unfinished}/{temporary}").is_file:  # else an earlier try has moved it
                    files.move(f"{unfinished}/{temporary}", f"{target}/{name}")
            yield batch.drop(columns="temporary")

    manifest = f"{folder.rstrip('/')}/manifest"
    spark.read.parquet(written).mapInPandas(publish, WRITTEN.replace("temporary string, ", "")).write.parquet(manifest)
    store.delete_dir(root)  # what is left there are files of tasks that were tried again
    return spark.read.parquet(manifest)


def _named_fields(stream) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.decode("utf-8").lower()] = value.decode("utf-8").strip()
    return fields


def _records(stream) -> Iterator[tuple]:
    """The records of an uncompressed WARC stream as ``READ`` lists them, without the file's name."""
    def key_of(value: str | None) -> str | None:
        return unquote(value[1:-1].removeprefix(RECORD_ID)) or None if value else None

    while stream.readline():
        fields = _named_fields(stream)
        block = stream.read(int(fields["content-length"]))
        stream.readline(), stream.readline()
        head, _, payload = block.partition(b"\r\n\r\n")
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        length = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        digest = stated if revisit else base32_sha1(payload)
        intact = fields["warc-block-digest"] == f"sha1:{base32_sha1(block)}" and (revisit or (digest, len(payload)) == (stated, length))
        yield (fields["warc-type"], key_of(fields["warc-record-id"]), fields.get("warc-target-uri"),
               key_of(fields.get("warc-refers-to")), None if revisit else payload, length if revisit else len(payload), digest, intact)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, batch_bytes: int = 1 << 25) -> DataFrame:
    """The records of all files that the manifest under ``folder`` lists, one task per file.

    ``payload_digest`` and ``payload_bytes`` are those of the full payload, of a revisit
    as its headers state them. ``intact`` tells whether a record's content has
    the digests and length in its headers. ``payloads=False`` leaves the column ``payload`` null.
    """
    names = [name.split()[0] for name in READ.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = {"payload": pa.binary(), "payload_bytes": pa.int64(), "intact": pa.bool_()}
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kinds.get(n, pa.string())) for n, column in zip(names, zip(*rows))], names)

        store, root = FileSystem.from_uri(folder.rstrip("/"))
        for files in batches:
            for name in files.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_file(f"{root}/{name}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for found in _records(stream):
                        rows.append((name, *found[:4], found[4] if payloads else None, *found[5:]))
                        held += 500 + (len(found[4] or b"") if payloads else 0)
                        if held >= batch_bytes:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("name")
    return files.repartition(max(files.count(), 1)).mapInArrow(read, READ)
