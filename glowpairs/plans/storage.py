"""Where jobs keep intermediate and scratch tables, and small file-system helpers.

Intermediate tables go under the session's checkpoint folder (`spark.checkpoint.dir`),
which on a cluster names shared storage that survives the loss of any executor. Only
when it is unset and Spark runs in local mode does a fresh local folder stand in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    root = tempfile.mkdtemp(prefix="glowpairs-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def signature(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of every file under a path or pattern."""
    p, fs = _fs(spark, path)
    found = []
    for top in fs.globStatus(p) or []:
        files = fs.listFiles(top.getPath(), True)
        while files.hasNext():
            f = files.next()
            found.append((str(f.getPath()), int(f.getLen()), int(f.getModificationTime())))
    return sorted(found)


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    row = spark.read.text(path, wholetext=True).first()
    return row[0] if row else ""


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write df as Parquet and read it back: a lineage cut that survives executor loss."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
