"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach,
    and a cluster session without it is refused: a folder on one machine
    would not survive the loss of that machine.  Only a local session (as
    in tests) without the setting gets a fresh local folder, registered as
    the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="voltframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's written tables under the shared checkpoint root.

    With ``fresh`` the folder name carries a unique suffix, so each run
    writes to its own place and nothing has to be deleted.
    """
    base = f"{checkpoint_root(spark)}/{name}"
    return f"{base}-{uuid.uuid4().hex[:12]}" if fresh else base


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared root and read back, so later steps do not repeat it."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Adds the rows of ``df`` to a small shared table; writers at the same time don't disturb each other."""
    df.coalesce(1).write.parquet(f"{path}/{uuid.uuid4().hex[:12]}")


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that ``append`` has put under ``path`` so far, none where there is no such folder."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def kept_path(spark: SparkSession, name: str, folder: str) -> str:
    """The one place where results called ``name`` of the landed ``folder`` live, whatever lands there later."""
    return f"{checkpoint_root(spark)}/{name}/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:20]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory on the file system Spark reads from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of this library's source, so tables written by other code are never reused."""
    h = hashlib.sha1()
    root = Path(__file__).resolve().parent
    for p in sorted(root.rglob("*.py")):
        h.update(p.relative_to(root).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()


#: Landed bytes whose series one task sorts and fills; in memory they take some fifteen times as much.
SERIES_BYTES = 8 << 20


def series_tasks(spark: SparkSession, paths) -> int:
    """How many tasks the series of the tables under ``paths`` are dealt to, so that a task's share does not grow with the tables."""
    conf, total = spark.sparkContext._jsc.hadoopConfiguration(), 0
    for p in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        total += fs.getContentSummary(path).getLength() if fs.exists(path) else 0
    return max(spark.sparkContext.defaultParallelism, -(-total // SERIES_BYTES))


def input_fingerprint(spark: SparkSession, paths) -> str:
    """Size and modification time of each input path, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in sorted(paths):
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if fs.exists(hp):
            summary = fs.getContentSummary(hp)
            parts.append(f"{p}:{summary.getLength()}:{fs.getFileStatus(hp).getModificationTime()}")
        else:
            parts.append(f"{p}:absent")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()


def derived_table_path(spark: SparkSession, name: str, folder: str, inputs) -> str:
    """Where a table derived from ``inputs`` of ``folder`` lives under the shared root.

    The name carries the input fingerprint and the code fingerprint, so a
    rerun on the same data with the same code finds and reuses it, and any
    change of either writes a new table.
    """
    tag = hashlib.sha1(f"{folder.rstrip('/')}|{input_fingerprint(spark, inputs)}|{code_fingerprint()}"
                       .encode()).hexdigest()[:20]
    return f"{checkpoint_root(spark)}/{name}/{tag}"


def state_path(spark: SparkSession, name: str, table: str, schema: T.StructType) -> str:
    """Where an incremental job over ``table`` keeps its progress and its result.

    A table held as a directory grows by new files, so its path alone names
    the state, and the next run goes on where the last one ended.  A table
    held in one file is replaced as a whole; its size and time belong to the
    name, so a replaced file is read anew.  ``schema`` is that of the result:
    another shape starts another state.
    """
    held = table if is_directory(spark, table) else input_fingerprint(spark, [table])
    tag = hashlib.sha1(f"{table}|{held}|{schema.simpleString()}".encode()).hexdigest()[:20]
    return f"{checkpoint_root(spark)}/{name}/{tag}"
