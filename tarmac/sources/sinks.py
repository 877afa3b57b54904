"""Writing and reading stored tables.

A table is a folder that holds each full write as a folder of its own, a *version*. The newest version that Spark marked
as complete is the table's content, so a failed write changes nothing, and whoever reads an earlier version can finish.
Replaced versions stay until :func:`expire_versions` or the storage's retention policy removes them.

Single partitions are replaced inside the current version: staged first, then swapped in by rename. The renames are
listed beside the version before the first one. If a run stops in between, readers follow the list and the next writer finishes it.
Folder operations go through the Hadoop file-system API of the session, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Versions that this session wrote and partitions that it set aside.
_WRITTEN: list[str] = []

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Fs:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.p(path)))

    def rename(self, src: str, dst: str) -> None:
        parent = self.p(dst).getParent()
        if parent is not None and not self.fs.exists(parent):
            self.fs.mkdirs(parent)
        if not self.fs.rename(self.p(src), self.p(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, in order; none if it isn't there."""
        found = self.fs.listStatus(self.p(path)) if self.exists(path) else []
        return sorted(f.getPath().getName() for f in found if f.isDirectory())

    def delete(self, path: str) -> None:
        self.fs.delete(self.p(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Create the file whole: readers see all of it or nothing."""
        out = self.fs.create(self.p(path + ".tmp"), True)
        out.write(bytearray(text, "utf-8"))
        out.close()
        self.rename(path + ".tmp", path)

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.p(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


def file_system(spark: SparkSession, path: str) -> _Fs:
    return _Fs(spark, path)


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that begin with ``prefix`` and whose write has been completed, in order."""
    fs = file_system(spark, path)
    return [f for f in fs.folders(path) if f.startswith(prefix) and fs.exists(f"{path}/{f}/_SUCCESS")]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder with the content of the table at ``path``; None before its first write."""
    versions = complete_folders(spark, path, "v")
    return f"{path}/{versions[-1]}" if versions else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def clustered(df: DataFrame, partition_by: str, cluster_by: str, spread: str | None = None) -> DataFrame:
    """Group rows by table partition and sort them by the cluster column inside
    each task, so each partition's files hold runs of one cluster value.

    The rebalance hint hash-partitions on the table partition column and lets
    adaptive execution split a partition that is too large (a busy day) over
    several tasks and merge small ones, without a sampling pass over the input.
    """
    keys = [partition_by, cluster_by] + ([spread] if spread else [])
    return df.hint("rebalance", partition_by).sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, cluster_by: str | None = None,
                spread: str | None = None) -> str:
    """Replace the content of the table at ``path`` with ``df``; returns the new version's folder."""
    data = clustered(df, partition_by, cluster_by, spread) if partition_by and cluster_by else df
    last = current_version(df.sparkSession, path)
    number = int(last.rsplit("/v", 1)[1].split("-")[0]) + 1 if last else 1
    version = f"{path}/v{number:08d}-{uuid.uuid4().hex[:12]}"
    data.write.parquet(version, mode="errorifexists", partitionBy=partition_by)
    _WRITTEN.append(version)
    return version


def partition_folder(column: str, value) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def _open_moves(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Renames that a partition swap still has to do."""
    fs = file_system(spark, path)
    if not fs.exists(f"{path}/_moves"):
        return []
    return [(a, b) for a, b in json.loads(fs.read_text(f"{path}/_moves")) if fs.exists(a) and not fs.exists(b)]


def finish_moves(spark: SparkSession, path: str) -> None:
    """Complete a partition swap that was begun; does nothing if there is none."""
    fs = file_system(spark, path)
    if fs.exists(f"{path}/_moves"):
        for source, target in json.loads(fs.read_text(f"{path}/_moves")):
            if fs.exists(source) and not fs.exists(target):
                fs.rename(source, target)
        fs.rename(f"{path}/_moves", f"{path}/_moved-{uuid.uuid4().hex[:12]}")


def rewrite_partitions(content: DataFrame, path: str, partition_by: str, partitions: Iterable,
                       cluster_by: str | None = None, spread: str | None = None) -> list:
    """Replace the listed partitions of the table at ``path`` with ``content``.

    ``content`` must hold the complete new rows of exactly those partitions. A partition that the new content
    leaves empty is taken out (dynamic partition overwrite alone would keep it and its stale rows).
    Replaced partitions move beside the version.
    """
    spark, done = content.sparkSession, list(partitions)
    current = current_version(spark, path)
    if current is None:
        write_table(content, path, partition_by, cluster_by, spread)
        return done
    tag = uuid.uuid4().hex[:12]
    staging, previous = f"{path}/_staging-{tag}", f"{path}/_previous-{tag}"
    data = clustered(content, partition_by, cluster_by, spread) if cluster_by else content
    data.write.mode("errorifexists").partitionBy(partition_by).parquet(staging)
    fs, moves = file_system(spark, path), []
    finish_moves(spark, path)
    for folder in (partition_folder(partition_by, value) for value in done):
        moves += [(f"{current}/{folder}", f"{previous}/{folder}")] if fs.exists(f"{current}/{folder}") else []
        moves += [(f"{staging}/{folder}", f"{current}/{folder}")] if fs.exists(f"{staging}/{folder}") else []
    fs.write_text(f"{path}/_moves", json.dumps(moves))
    finish_moves(spark, path)
    _WRITTEN.append(previous)
    fs.delete(staging)  # written by this call; its partitions have all moved out
    return done


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the current version of a table; with ``schema`` the columns come back in its order
    and partition values in its types. Reading never moves a file: partitions that a stopped swap
    left open are read where they are."""

    def rows(folder: str) -> DataFrame:
        if schema is not None:
            return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
        return spark.read.option("mergeSchema", "true").parquet(folder)

    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"there is no table at {path}")
    moves = _open_moves(spark, path)
    stale = {a.rsplit("/", 1)[1] for a, _ in moves}
    if not stale:
        return rows(current)
    column = next(iter(stale)).split("=")[0]
    value = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
    kept = rows(current).where(~value.isin([s.split("=", 1)[1] for s in stale]))
    fresh = {a.rsplit("/", 1)[0] for a, _ in moves if "/_staging-" in a}
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(rows, fresh), kept)


def expire_versions(spark: SparkSession, path: str) -> list[str]:
    """Delete what later writes of this session have replaced in the table at ``path``; returns the folders.

    Only folders that this session wrote or set aside are deleted. The current version stays, and while a partition swap is open so
    does everything else, since finishing it may need any of it. Run it when no reader of an earlier version is left.
    """
    fs, current = file_system(spark, path), current_version(spark, path)
    if fs.exists(f"{path}/_moves"):
        return []
    replaced = [f for f in _WRITTEN if f.startswith(f"{path}/") and f != current and fs.exists(f)]
    for folder in replaced:
        fs.delete(folder)
        _WRITTEN.remove(folder)
    return replaced
