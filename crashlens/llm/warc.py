"""Write records as sharded WARC archives whose bytes depend on the records alone, and read them back.

Records are sorted by key and cut into shards of about equal size. A task writes
a shard as a run of gzip files, starting the next one when a file has reached
its compressed size. Files are written under temporary names; Spark commits the
list of those that belong to finished tasks, and only these get their final
names and enter the manifest. A task that is run again writes the same bytes.

Payloads that occur again are stored once: of equal payloads, the record with
the largest key holds it and the others refer to it (``revisit``).
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import new_folder, running_total, settle, table

PARTS = "shard long, part long, records long, bytes long, sha256 string, written string, name string"
RECORDS = "key string, record_type string, refers_to string, payload_bytes long, payload_digest string, uri string"
_ID = "urn:record:"


def _http_head(length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()


def record_bytes(key: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit, which leaves the payload out."""
    head = _http_head(len(payload))
    block = head if refers_to is not None else head + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_ID}{quote(key, safe='')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(uri or f"{_ID}{key}", safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", f"sha1:{hashlib.sha1(payload).hexdigest()}"),
        ("WARC-Block-Digest", f"sha1:{hashlib.sha1(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields.insert(4, ("WARC-Refers-To", f"<{_ID}{quote(refers_to, safe='')}>"))
        fields.insert(5, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Archive:
    """One file of a shard, written under a temporary name."""

    def __init__(self, folder: str, shard: int, part: int):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.row = {"shard": shard, "part": part, "records": 0, "bytes": 0}
        self.row["name"] = f"{shard:06d}-{part:04d}.warc.gz"
        self.row["written"] = f"unfinished/{self.row['name']}.{uuid.uuid4().hex}"
        self.store.create_dir(f"{root}/unfinished", recursive=True)
        self.out = self.store.open_output_stream(f"{root}/{self.row['written']}", compression=None)
        self.digest = hashlib.sha256()

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.digest.update(data)
        self.row["records"] += 1
        self.row["bytes"] += len(data)

    def close(self) -> pd.DataFrame:
        self.out.close()
        return pd.DataFrame([self.row | {"sha256": self.digest.hexdigest()}])


def _writer(folder: str, roll_bytes: int, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = None
        for batch in batches:
            for shard, key, uri, payload, refers_to in batch.itertuples(index=False, name=None):
                if archive and (archive.row["shard"] != shard or archive.row["bytes"] >= roll_bytes):
                    part = archive.row["part"] + 1 if archive.row["shard"] == shard else 0
                    yield archive.close()
                    archive = _Archive(folder, shard, part)
                archive = archive or _Archive(folder, shard, 0)
                archive.add(record_bytes(key, uri, payload.encode("utf-8", "surrogatepass"), refers_to, date))
        if archive:
            yield archive.close()

    return write


def _publisher(folder: str):
    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for written, name in zip(batch["written"], batch["name"], strict=True):
                if store.get_file_info(f"{root}/{written}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{written}", f"{root}/{name}")
            yield batch

    return publish


def _shard_starts(sizes: DataFrame, shard_bytes: int) -> list:
    """Least key of every shard but the first, when sorted records are cut each ``shard_bytes``."""
    lined = settle(sizes.orderBy("key").withColumn("run", F.spark_partition_id()))
    placed = running_total(lined, [], [F.col("key")], F.col("size"), "before", F.col("run"))
    shards = placed.groupBy(F.floor(F.col("before") / F.lit(shard_bytes)).alias("shard")).agg(F.min("key").alias("key"))
    return sorted(r["key"] for r in shards.where("shard > 0 and key is not null").select("key").distinct().collect())


def write_archives(
    records: DataFrame, folder: str, key: str, uri: str, payload: str, date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000, shard_bytes: int = 32 << 20, roll_bytes: int = 8 << 20,
) -> DataFrame:
    """Write ``records`` to the new ``folder`` and return its manifest, one row for each file.

    A null payload is written as an empty one, a null URI as one made of the key.
    Payloads under ``min_revisit_bytes`` are always stored in full. Rows that
    share a key are stored alike: all hold the payload, or all refer to another
    key. Null keys are written as an empty key. The driver sees one key for each
    shard. An empty table gives an empty manifest.
    """
    spark = records.sparkSession
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    plain = records.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"), body.alias("payload"))
    plain = plain.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    starts = np.array(_shard_starts(plain.select("key", F.col("size") + F.lit(512).alias("size")).toDF("key", "size"), shard_bytes))

    @F.pandas_udf("long")
    def shard_of(keys: pd.Series) -> pd.Series:
        found = np.zeros(len(keys), np.int64)
        known = keys.notna().to_numpy()
        if len(starts):
            found[known] = np.searchsorted(starts, keys[known].to_numpy(starts.dtype), "right")
        return pd.Series(found)

    # Written first, so that Spark knows its size: a short list goes to the records, which then move only once.
    (
        plain.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max("key").alias("holder"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "holder")
        .write.parquet(f"{folder}/repeated")
    )
    repeated = spark.read.parquet(f"{folder}/repeated")
    refers_to = F.when((F.col("size") >= min_revisit_bytes) & (F.col("key") != F.col("holder")), F.col("holder"))
    dealt = (
        plain.join(repeated, "digest", "left").withColumn("shard", shard_of("key"))
        .repartitionById(len(starts) + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "key", "digest", "uri")
        .select("shard", F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"), "uri", "payload",
                refers_to.cast("string").alias("refers_to"))
    )
    dealt.mapInPandas(_writer(folder, roll_bytes, date), PARTS).write.parquet(f"{folder}/finished")
    finished = spark.read.schema(PARTS).parquet(f"{folder}/finished")
    finished.mapInPandas(_publisher(folder), PARTS).drop("written").write.json(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of an archive folder: shard, part, records, bytes, sha256, name."""
    return spark.read.schema(PARTS).json(f"{folder}/manifest").drop("written")


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an unpacked archive; raises ValueError where a digest or a record's end is wrong."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"a record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha1:{hashlib.sha1(block).hexdigest()}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        refers_to = fields.get("WARC-Refers-To")
        yield {
            "key": unquote(fields["WARC-Record-ID"][len(_ID) + 1: -1]),
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and unquote(refers_to[len(_ID) + 1: -1]),
            "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest,
            "uri": unquote(fields["WARC-Target-URI"]),
            "payload": payload,
        }


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The records of the files in ``manifest``; a revisit has an empty payload."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        columns = [c.split()[0] for c in RECORDS.split(", ")] + ["payload"] * with_payload
        for batch in batches:
            for name in batch["name"]:
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for row in parse_records(io.BufferedReader(stream)):
                        rows.append([row[c] for c in columns])
                        held += with_payload * len(row["payload"]) + 200
                        if held > 8 << 20:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = manifest.select("name")
    return files.repartition(max(1, files.count())).mapInPandas(read, RECORDS + ", payload binary" * with_payload)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives and read them back.

    Returns page_id, payload_bytes, payload_digest (SHA-1), record_type and refers_to.
    """
    out = new_folder(spark, "archives")
    manifest = write_archives(table(spark, folder, "pages"), out, "page_id", "url", "html")
    return read_archives(manifest, out).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "uri",
    )
