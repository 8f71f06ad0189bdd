"""Where jobs keep their tables, and how they write them.

Jobs write to the shared folder the cluster names in `spark.checkpoint.dir`
(or `shopdeck.warehouse.dir` when set), so that written tables and lineage
checkpoints survive the loss of any executor. Only a local-mode session
with neither setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "shopdeck.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads `spark.checkpoint.dir`; only in local mode, and only when it is
    unset, a new temporary folder is made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor shares"
            )
        configured = tempfile.mkdtemp(prefix="shopdeck-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint_every(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the tables jobs write."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "shopdeck-warehouse")


def dataset_root(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """Folder for the tables derived from the inputs in `source_dir`.

    Keyed by the input location, so jobs over different inputs never mix
    their snapshots while reruns over the same input land in the same place. The
    location is qualified by its own file system, so a remote folder gives the
    same key wherever the job is started.
    """
    fs, path = _fs_path(spark, source_dir)
    qualified = path.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()
    key = hashlib.sha1(qualified.encode("utf-8")).hexdigest()[:16]
    return os.path.join(root or warehouse_root(spark), key)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a whole table, schema included, and return it as stored.

    The rows go to a folder of their own. Only when all are written does an empty
    marker file, created in one step, make that folder the table. A stop before then
    leaves the old table readable, and a query that reads the old one isn't disturbed.
    """
    number = len(marks(df.sparkSession, f"{path}/_current"))
    version = f"{number:09d}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}/{version}")
    mark(df.sparkSession, f"{path}/_current", version)
    return stored_table(df.sparkSession, path)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that `overwrite_table` last completed at `path`."""
    return spark.read.parquet(f"{path}/{max(marks(spark, f'{path}/_current'))}")


def append_rows(df: DataFrame, path: str, key: str) -> None:
    """Add rows to a table under a key. Adding the same key again adds nothing, so a job
    that was stopped can simply be repeated."""
    if not any(name.rsplit(".", 1)[0] == key for name in marks(df.sparkSession, f"{path}/_added")):
        name = f"{key}.{uuid.uuid4().hex}"
        df.write.parquet(f"{path}/{name}")
        mark(df.sparkSession, f"{path}/_added", name)


def appended_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows that `append_rows` has added at `path`."""
    return spark.read.parquet(*[f"{path}/{name}" for name in marks(spark, f"{path}/_added")])


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Record `name` in `folder` for good, as an empty file: it is there or it isn't."""
    fs, path = _fs_path(spark, f"{folder}/{name}")
    fs.create(path, True).close()


def marks(spark: SparkSession, folder: str) -> list[str]:
    """The names recorded in `folder`, sorted."""
    fs, path = _fs_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists in the job's file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the number, size and last change of the files under `paths`, which
    the file system sums up itself. Tables derived from inputs with the same
    fingerprint can be reused."""
    entries = []
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        summary, status = fs.getContentSummary(hpath), fs.getFileStatus(hpath)
        entries.append(f"{path}:{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(entries).encode("utf-8")).hexdigest()
