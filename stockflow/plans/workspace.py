"""Durable tables shared by jobs: written once, reused, and found again after a stop.

A job writes the intermediate tables others build on (ledger, episodes,
classes, safety stock, order audit) into a workspace folder under the
cluster's checkpoint directory (``spark.checkpoint.dir``), never a
machine-local folder. Each table lives at a path derived from

* the version of this library's code,
* the table name and its parameters, and
* a fingerprint of every source table it depends on (file names, sizes
  and modification times),

so a restarted job finds a finished table and reads it instead of
recomputing it, while changed inputs or code get a fresh path. A table
counts as finished only when Spark's commit marker (``_SUCCESS``) exists.
Written tables also cut the lineage of long plans, and unlike a cache
they survive the loss of an executor.

Each workspace remembers the tables it has handed out. ``release`` gives them up,
and those that this process wrote and no other workspace of it uses are deleted.
"""

from __future__ import annotations

import hashlib
import math
import re
import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import stockflow


def _code_version() -> str:
    digest = hashlib.sha1(stockflow.__version__.encode())
    root = Path(stockflow.__file__).parent
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Spark's own checkpoints go to a per-application subfolder of it; the
    workspace uses the folder itself so that a restarted application finds
    earlier tables. When nothing is configured and Spark runs in local mode,
    a fresh folder is created for this process. A cluster must name a
    shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="stockflow-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


_FILE_STATUS = re.compile(r"FileStatus\{path=(.*?); isDirectory=(true|false);(?: length=(\d+);)?.*? modification_time=(\d+);")


def _source_files(spark: SparkSession, path: str) -> list[tuple[str, int, str]] | None:
    """Name, size and modification time of each file of a source table; None if there is no such table.

    Each folder is listed with one call, however many files it holds.
    """
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    arrays, new_path = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils, spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    entries, folders = [], [hpath]
    while folders:
        listed = fs.listStatus(folders.pop())
        found = _FILE_STATUS.findall(arrays.toString(listed))
        if len(found) != len(listed):  # missing files would let tables of older data pass for current ones
            raise RuntimeError(f"can't read the file listing of {path}")
        for name, is_folder, length, modified in found:
            if is_folder == "true":
                folders.append(new_path(name))
            else:
                entries.append((name, int(length), modified))
    return entries


def _digest(files: list[tuple[str, int, str]] | None) -> str:
    if files is None:
        return "missing"
    return hashlib.sha1("\n".join(sorted(f"{name}|{length}|{modified}" for name, length, modified in files)).encode()).hexdigest()[:16]


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of a source table's files: names, sizes and modification times."""
    return _digest(_source_files(spark, path))


SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

#: Source files to a shuffle partition. Rows of these tables take about twenty times as much memory once hashed or sorted.
BYTES_PER_PARTITION = 16 * 1024 * 1024


def spread_shuffles(spark: SparkSession, source_bytes: int) -> None:
    """Raise the session's number of shuffle partitions to what a source table of this size needs; never lower it.

    With a fixed number, partitions grow with the tables until they no longer fit in
    memory and spill. The number is a power of two, so that it, and with it the
    buckets of shared tables, seldom changes.
    """
    needed = 1 << max(0, math.ceil(source_bytes / BYTES_PER_PARTITION) - 1).bit_length()
    if needed > int(spark.conf.get(SHUFFLE_SETTING)):
        spark.conf.set(SHUFFLE_SETTING, needed)


BUCKETS_SETTING = "spark.stockflow.buckets"


def bucket_count(spark: SparkSession) -> int:
    """Buckets of the bucketed shared tables: ``spark.stockflow.buckets``, else the shuffle partitions."""
    return int(spark.conf.get(BUCKETS_SETTING, None) or spark.conf.get(SHUFFLE_SETTING))


#: Tables written by this process, with their catalog name if they have one, and how many workspaces use each table.
_written: dict[str, str | None] = {}
_users: Counter[str] = Counter()


class Workspace:
    """Folder of finished tables keyed by code version, parameters and sources.

    ``sources`` maps each source table name to its fingerprint.
    """

    def __init__(self, spark: SparkSession, root: str, sources: Mapping[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = dict(sources)
        self._used: dict[str, str] = {}  # table names by path

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str, names: Iterable[str], fmt: str = "parquet") -> Workspace:
        """Workspace for the named source tables stored as ``<folder>/<name>.<fmt>``.

        Shuffles of the session are spread over enough partitions for the largest of them.
        """
        base = folder.rstrip("/")
        files = {n: _source_files(spark, f"{base}/{n}.{fmt}") for n in names}
        spread_shuffles(spark, max((sum(length for _, length, _ in found or ()) for found in files.values()), default=0))
        sources = {n: _digest(found) for n, found in files.items()}
        root = f"{checkpoint_root(spark).rstrip('/')}/stockflow-tables/{CODE_VERSION}"
        return cls(spark, root, sources)

    def location(self, name: str, depends_on: Sequence[str], params: str = "") -> str:
        digest = hashlib.sha1(params.encode())
        for source in sorted(depends_on):
            digest.update(f"{source}={self.sources.get(source, '')};".encode())
        return f"{self.root}/{name}/{digest.hexdigest()[:16]}"

    def is_finished(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        depends_on: Sequence[str],
        params: str = "",
        bucket_by: str | None = None,
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the finished table, or build, write and then read it.

        ``bucket_by`` hash-partitions the files by that column into
        ``spark.stockflow.buckets`` buckets (by default as many as
        ``spark.sql.shuffle.partitions``), so later joins and windows on the
        column can read them without another shuffle.
        """
        n_buckets = bucket_count(self.spark) if bucket_by else 0
        if bucket_by:
            params = f"{params}|buckets={n_buckets}"
        path = self.location(name, depends_on, params)
        if path not in self._used:
            self._used[path] = name
            _users[path] += 1
        if not self.is_finished(path):
            df = build()
            writer = df.write.mode("overwrite").format("parquet")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            if bucket_by:
                writer = writer.bucketBy(n_buckets, bucket_by)
                if sort_by:
                    writer = writer.sortBy(*sort_by)
                writer.option("path", path).saveAsTable(self._catalog_name(name, path))
            else:
                writer.save(path)
            _written[path] = self._catalog_name(name, path) if bucket_by else None
        if bucket_by:
            return self._bucketed(name, path, n_buckets, bucket_by, sort_by)
        if partition_by:  # without rows there is no file to take the schema from
            return self.spark.read.schema(build().schema).parquet(path)
        return self.spark.read.parquet(path)

    def release(self) -> dict[str, int]:
        """Give up all tables of this workspace and delete those no longer in use; returns the bytes freed by table name.

        Only tables that this process wrote are deleted. DataFrames that still read
        them fail afterwards, so collect or write results first. Other applications
        are not asked: release tables only when none reads them.
        """
        freed: dict[str, int] = {}
        for path, name in self._used.items():
            _users[path] -= 1
            if _users[path] or path not in _written:
                continue
            table, (fs, hpath) = _written.pop(path), _hadoop_fs(self.spark, path)
            if table:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            freed[name] = freed.get(name, 0) + (fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0)
            fs.delete(hpath, True)
        self._used.clear()
        return freed

    def _catalog_name(self, name: str, path: str) -> str:
        tag = hashlib.sha1(path.encode()).hexdigest()[:10]
        return f"stockflow_{name}_{tag}"

    def _bucketed(self, name: str, path: str, n: int, bucket_by: str, sort_by: Sequence[str]) -> DataFrame:
        table = self._catalog_name(name, path)
        if not self.spark.catalog.tableExists(table):
            # A restarted session: declare the finished files as the bucketed table again.
            files = self.spark.read.parquet(path)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields)
            sorted_by = f" SORTED BY ({', '.join(sort_by)})" if sort_by else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                f"CLUSTERED BY ({bucket_by}){sorted_by} INTO {n} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(table)

