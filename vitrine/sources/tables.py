"""A warehouse of named tables stored as versioned Parquet folders.

Plain Parquet has no transactional replace, and Spark refuses to overwrite a
table it is reading. So every write of a table goes to a new folder
``<root>/<name>/v00000007`` and the table's current state is the newest
version whose ``_SUCCESS`` marker exists (Spark writes it when the job
commits). Version ids are a millisecond time stamp plus a random suffix, so
two jobs writing the same table at once never share a folder; the newest
started version that committed is current. A job that dies mid-write leaves an uncommitted folder that readers
never see: the table holds the old or the new state, never a partial one.
A small JSON file beside each version carries run metadata (for example the
``as_of`` of a history run or the batch id of a stream), so reruns can tell
what was already applied.

The warehouse root is an argument. ``TableStore.for_lake`` derives one under
the shared folder the session names in ``spark.checkpoint.dir`` (or
``spark.vitrine.warehouse.dir`` when set), keyed by the lake folder, the sizes and
times of its files and the code version, so marts are rebuilt whenever the
lake or the code changes and reused otherwise.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import vitrine
from vitrine.operators.joins import without_keys
from vitrine.sources.checkpoints import checkpoint_folder
from vitrine.sources.lake import lake_path
from vitrine.sources.schemas import LAKE_TABLES

_VERSION = re.compile(r"^v(\d{13}-[0-9a-f]{8})$")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for stored state: ``spark.vitrine.warehouse.dir`` when set,
    else ``vitrine`` under the session's checkpoint folder (see
    ``vitrine.sources.checkpoints``)."""
    explicit = spark.conf.get("spark.vitrine.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_folder(spark)}/vitrine"


def _code_digest() -> str:
    """Digest of this package's source, so stored marts follow code changes."""
    h = hashlib.sha1(vitrine.__version__.encode())
    base = os.path.dirname(vitrine.__file__)
    for dirpath, dirnames, filenames in os.walk(base):
        dirnames.sort()
        for fn in sorted(filenames):
            if fn.endswith((".py", ".sql")):
                with open(os.path.join(dirpath, fn), "rb") as fh:
                    h.update(fn.encode())
                    h.update(fh.read())
    return h.hexdigest()


_DIGEST = None


def code_digest() -> str:
    global _DIGEST
    if _DIGEST is None:
        _DIGEST = _code_digest()
    return _DIGEST


def lake_fingerprint(spark: SparkSession, lake_root: str, tables=None) -> str:
    """Hash of the lake folder and the state of each table, from file-system
    metadata only (no data is read). A single-file table contributes its size
    and modification time; a folder written by a committed job contributes
    its ``_SUCCESS`` marker's time, so the cost does not grow with the number
    of files. Only a folder without a marker is listed file by file."""
    h = hashlib.sha1(lake_root.encode())
    for t in tables or sorted(LAKE_TABLES):
        fs, p = hadoop_fs(spark, lake_path(lake_root, t))
        if not fs.exists(p):
            h.update(f"{t}:absent".encode())
            continue
        st = fs.getFileStatus(p)
        if not st.isDirectory():
            h.update(f"{t}:{st.getLen()}:{st.getModificationTime()}".encode())
            continue
        marker = hadoop_path(spark, f"{st.getPath().toString()}/_SUCCESS")
        if fs.exists(marker):
            h.update(f"{t}:{fs.getFileStatus(marker).getModificationTime()}".encode())
            continue
        it = fs.listFiles(p, True)
        parts = []
        while it.hasNext():
            f = it.next()
            parts.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
        for s in sorted(parts):
            h.update(s.encode())
    return h.hexdigest()


_LAST_STAMP = 0


def next_stamp() -> int:
    """Milliseconds since the epoch, strictly increasing within the process,
    so versions written one after another always sort in write order."""
    global _LAST_STAMP
    _LAST_STAMP = max(int(time.time() * 1000), _LAST_STAMP + 1)
    return _LAST_STAMP


def write_json(spark: SparkSession, path: str, obj) -> None:
    """Writes a small JSON document to any Hadoop-compatible file system."""
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(obj, default=str).encode()))
    finally:
        out.close()


def read_json(spark: SparkSession, path: str):
    """Reads a small JSON document, or None when it does not exist."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_lake(cls, spark: SparkSession, lake_root: str) -> "TableStore":
        """The warehouse that holds the layers built from one lake folder."""
        key = hashlib.sha1(
            (lake_fingerprint(spark, lake_root) + code_digest()).encode()
        ).hexdigest()[:16]
        return cls(spark, f"{shared_folder(spark)}/warehouse/{key}")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str, committed_only: bool = True) -> list[str]:
        fs, p = hadoop_fs(self.spark, self.table_path(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if not m or not st.isDirectory():
                continue
            if committed_only and not fs.exists(hadoop_path(self.spark, f"{st.getPath().toString()}/_SUCCESS")):
                continue
            out.append(m.group(1))
        return sorted(out)

    def latest_version(self, name: str) -> str | None:
        v = self._versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def version_path(self, name: str, version: str) -> str:
        return f"{self.table_path(name)}/v{version}"

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The committed state of a table: its newest version with the
        increments committed since, or exactly the ``version`` asked for."""
        if version is None and self.exists(name):
            base = self.read(name, self.latest_version(name))
            log = self.increments(name)
            return merged(base, log, self.increment_key) if log.committed_ids() else base
        v = version
        if v is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        stored = self.meta(name, v).get("schema")
        if stored is None:
            return self.spark.read.parquet(self.version_path(name, v))
        # Partitioned versions: the stored schema fixes partition column types
        # and restores the column order (partition columns are read last).
        schema = T.StructType.fromJson(json.loads(stored))
        return self.spark.read.schema(schema).parquet(self.version_path(name, v)).select(*schema.fieldNames())

    #: Rows of an increment replace earlier ones with the same value here.
    increment_key = "id_venda"

    def increments(self, name: str) -> "BatchLog":
        """Increments on top of the newest version; a new version has none."""
        return BatchLog(self.spark, f"{self.table_path(name)}_incrementos/{self.latest_version(name)}")

    def meta(self, name: str, version: str | None = None) -> dict:
        """Run metadata stored with a committed version ({} if none)."""
        v = self.latest_version(name) if version is None else version
        if v is None:
            return {}
        return read_json(self.spark, f"{self.version_path(name, v)}.json") or {}

    def write(self, df: DataFrame, name: str, meta: dict | None = None, partition_by=None) -> str:
        """Replaces a table whole by committing a new version; returns it.

        The metadata file is written first and only counts once the data
        folder is committed, so a crash leaves the previous state current.
        """
        version = f"{next_stamp():013d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            meta = dict(meta or {}, schema=df.schema.json())
        if meta is not None:
            write_json(self.spark, f"{self.version_path(name, version)}.json", meta)
        # A version folder is new by construction; nothing is ever overwritten.
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, version))
        return version

    def scratch(self, label: str) -> str:
        """A new folder for one run's private state (never reused)."""
        stamp = time.strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/_runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"

    def store_and_read(self, df: DataFrame, name: str, meta: dict | None = None, partition_by=None) -> DataFrame:
        v = self.write(df, name, meta=meta, partition_by=partition_by)
        return self.read(name, v)


def merged(base: DataFrame, log: "BatchLog", key: str) -> DataFrame:
    """``base`` rows whose key is in no increment and, per key, the rows of the
    latest increment that holds it. Rows without a key are never replaced."""
    rows = log.read(base.schema, with_batch=True)
    latest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("batch").alias("_last"))
    newest = rows.join(latest, key, "left").where(F.col(key).isNull() | (F.col("batch") == F.col("_last")))
    return without_keys(base, key, latest).unionByName(newest.select(*base.columns))


class BatchLog:
    """Per-batch output of a stream or of a run, one folder per batch.

    A batch writes only its own rows. Every attempt at a batch writes a new
    folder ``<root>/batch=<id>/tentativa=<stamp>``, which counts once its
    ``_SUCCESS`` marker is committed; when a batch is attempted again (a
    stream replaying it after a failure), readers take its latest committed
    attempt, so nothing is doubled and nothing written before is deleted.
    The cost of a batch is proportional to the batch, not to the table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={int(batch_id):012d}"

    def write(self, df: DataFrame, batch_id: int, partition_by=None) -> None:
        attempt = f"{self.folder(batch_id)}/tentativa={next_stamp():013d}{uuid.uuid4().hex[:6]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt)

    def _committed(self, up_to: int | None = None) -> dict[int, str]:
        """Latest committed attempt folder of each batch, by batch id, from
        one glob over the commit markers."""
        fs, _ = hadoop_fs(self.spark, self.root)
        markers = fs.globStatus(hadoop_path(self.spark, f"{self.root}/batch=*/tentativa=*/_SUCCESS"))
        found: dict[int, str] = {}
        for st in markers or []:
            attempt = st.getPath().getParent()
            batch = int(attempt.getParent().getName()[len("batch="):])
            if up_to is not None and batch > up_to:
                continue
            path = attempt.toString()
            if batch not in found or path > found[batch]:
                found[batch] = path
        return found

    def committed_ids(self, up_to: int | None = None) -> list[int]:
        """Ids of committed batches, oldest first, up to a batch id."""
        return sorted(self._committed(up_to))

    def read(self, schema, up_to: int | None = None, ids=None, with_batch: bool = False) -> DataFrame:
        """Rows of the committed batches (all, up to ``up_to``, or ``ids``),
        one attempt each; an empty frame before the first. Only the chosen
        folders are listed; the common base path keeps their partition
        layout consistent. With ``with_batch`` a ``batch`` column tells each
        row's batch id."""
        committed = self._committed(up_to)
        wanted = sorted(committed) if ids is None else [b for b in ids if b in committed]
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        full = T.StructType(
            schema.fields + [T.StructField("batch", T.LongType()), T.StructField("tentativa", T.StringType())]
        )
        names = schema.fieldNames() + (["batch"] if with_batch else [])
        if not wanted:
            return self.spark.createDataFrame([], full).select(*names)
        folders = [committed[b] for b in wanted]
        rows = self.spark.read.schema(full).option("basePath", self.root).parquet(*folders)
        return rows.select(*names)
