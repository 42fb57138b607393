"""Stored stage outputs in the cluster's shared checkpoint folder.

Stages are written as versioned Parquet folders under ``spark.checkpoint.dir``. A version counts
only once Spark's commit marker ``_SUCCESS`` exists, so a crashed write is never read; a rerun
with a complete version reuses it, and an incomplete one is rebuilt into a fresh version. Nothing
is ever deleted, so no run can destroy what another run or the user wrote.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local session without that setting gets a private
    temporary folder; a cluster session without it is an error, since machine-local folders are
    invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
        root = _LOCAL_ROOT.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="panelcast-"))
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


#: Subpackages whose code decides what a stage holds.
STAGE_CODE = ("functions", "operators", "plans", "sources", "streaming")


@cache
def code_fingerprint() -> str:
    """A hash of the library's code, part of every stage's path: results of changed code are never mixed up with older ones."""
    digest = hashlib.sha1()
    for package in STAGE_CODE:
        for file in sorted(files(f"panelcast.{package}").iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(f"{package}/{file.name}\0".encode() + file.read_bytes() + b"\0")
    return digest.hexdigest()


def dataset_path(spark: SparkSession, name: str, *inputs: object) -> str:
    """A stable folder for stage ``name`` computed from ``inputs`` (paths and parameters)."""
    digest = hashlib.sha1(repr((code_fingerprint(), inputs)).encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/panelcast/{name}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def complete_version(spark: SparkSession, path: str) -> str | None:
    """The newest folder directly under ``path`` that carries a commit marker, if any."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        child = status.getPath()
        if status.isDirectory() and fs.exists(child.suffix("/_SUCCESS")):
            stamp = fs.getFileStatus(child.suffix("/_SUCCESS")).getModificationTime()
            if best is None or stamp > best[0]:
                best = (stamp, child.toString())
    return best[1] if best else None


def new_version(path: str) -> str:
    return f"{path}/v={uuid.uuid4().hex}"


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None) -> DataFrame:
    """Return the stored table at ``path``; build, write and reread it when no complete version exists."""
    done = complete_version(spark, path)
    if done is None:
        target = new_version(path)
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        done = target
    return spark.read.parquet(done)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version under ``path`` and return the version folder."""
    target = new_version(path)
    df.write.mode("errorifexists").parquet(target, partitionBy=partition_by)
    return target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder; survives executor loss, unlike a local checkpoint.

    Writing a checkpoint runs the plan a second time after the job that computes it, so the rows
    are persisted (memory, spilling to disk) for the duration of the write and released after.
    """
    work_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def input_signature(spark: SparkSession, *paths: str) -> tuple:
    """Paths with their sizes and modification times, so stored stages are rebuilt when inputs change."""
    sig = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        if fs.exists(hpath):
            summary = fs.getContentSummary(hpath)
            stamp = fs.getFileStatus(hpath).getModificationTime()
            sig.append((path, int(summary.getLength()), int(stamp)))
        else:
            sig.append((path, None, None))
    return tuple(sig)
