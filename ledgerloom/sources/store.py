"""Versioned Parquet tables on shared storage.

Plain Parquet has no ``MERGE`` and a job must not overwrite the path it is
reading.  A versioned table therefore writes every new state to a fresh
``version=<n>`` folder and readers take the newest folder whose write
committed (Spark's ``_SUCCESS`` marker).  A failed or lost job leaves at
most an uncommitted folder behind, which readers ignore, so the table is
never seen half-written.  Older versions are kept (readers in flight may
still use them); pruning them is an operations decision.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import configured_checkpoint_dir

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    fs, hpath, jvm = _fs_and_path(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _VERSION_DIR.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


class VersionedTable:
    """A table whose every state is a committed Parquet version folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={version:010d}"

    def latest_version(self) -> int | None:
        versions = committed_versions(self.spark, self.root)
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest committed state (or a given version); None if empty."""
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.version_path(v))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or rewrite a given version number,
        used to make a replayed micro-batch idempotent) and return it."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self.version_path(version))
        return version


def current_path(spark: SparkSession, root: str) -> str:
    """Where the rows of a table lie now: its newest committed version, or
    ``root`` itself for a table without versions."""
    latest = VersionedTable(spark, root).latest_version()
    return root if latest is None else VersionedTable(spark, root).version_path(latest)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``."""
    fs, hpath, _ = _fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables stored as ``<name>.parquet`` in ``folder``."""
    return [n.removesuffix(".parquet") for n in folder_names(spark, folder) if n.endswith(".parquet")]


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables a job stores, on the cluster's shared storage.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``) when set,
    else the SQL warehouse folder; never a machine-local temporary folder.
    """
    base = configured_checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/ledgerloom-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps read files instead of repeating the work, and a lost executor
    costs only the tasks that it was running.
    """
    folder = scratch_root(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(actions: list[Callable[[], object]], parallelism: int = 4) -> list[object]:
    """Run independent Spark actions as concurrent jobs of one application
    (each from its own thread), returning their results in order."""
    if parallelism <= 1 or len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(actions))) as pool:
        return list(pool.map(lambda a: a(), actions))


def store_tables(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, parallelism: int = 4
) -> dict[str, DataFrame]:
    """Write each DataFrame as a Parquet table under ``root`` and return the
    stored tables, so later readers scan files instead of re-running plans.
    Independent writes run as concurrent jobs."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}

    def writer(name: str) -> Callable[[], None]:
        return lambda: tables[name].write.mode("overwrite").parquet(paths[name])

    run_concurrently([writer(n) for n in tables], parallelism)
    return {name: spark.read.parquet(paths[name]) for name in tables}


LAYERS = ("staging", "intermediate", "marts")


def materialize(df: DataFrame, layer: str, name: str, kind: str = "table", path: str | None = None) -> DataFrame:
    """Publish a model in a layer namespace (``staging``, ``intermediate``
    or ``marts``), a catalog database that is created if missing.

    A ``table`` is stored as Parquet, at ``path`` when given.  A ``view`` reads the
    model's rows of this run from a folder of their own, so that it outlasts the
    session; a later run replaces the view.  Returns the published relation.
    """
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {LAYERS}")
    spark = df.sparkSession
    if kind not in ("view", "table"):
        raise ValueError("kind must be 'view' or 'table'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    if kind == "view":
        folder = f"{path or scratch_root(spark, name)}/run-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{folder}`")
        return spark.table(f"{layer}.{name}")
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(f"{layer}.{name}")
    return spark.table(f"{layer}.{name}")
