"""Session helpers: shared work folders and recommended settings.

Jobs that write intermediate tables, models, stream checkpoints or exports put them
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when that is
unset and Spark runs in local mode do we fall back to a private temporary folder,
so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a cluster job of this package is meant to run with.  They are applied
# only by ``configure`` (tests, local runs); a cluster session keeps its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When neither
    is set and the master is local, a temporary folder is created and registered
    as both, so ``DataFrame.checkpoint`` works too.  A cluster session without the
    setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="starmart-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the work root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def kept_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder where a job keeps what it stores about the tables in ``source``, the same in every session."""
    return f"{work_root(spark)}/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def latest_slot(spark: SparkSession, folder: str, done: str = "_SUCCESS") -> str | None:
    """The newer of the two versions in ``folder`` that hold the file ``done``, or None."""
    jvm = spark._jvm
    marks = [jvm.org.apache.hadoop.fs.Path(f"{folder}/{slot}/{done}") for slot in "ab"]
    files = marks[0].getFileSystem(spark._jsc.hadoopConfiguration())
    found = [(files.getFileStatus(m).getModificationTime(), slot) for m, slot in zip(marks, "ab") if files.exists(m)]
    return f"{folder}/{max(found)[1]}" if found else None


def other_slot(spark: SparkSession, folder: str, done: str = "_SUCCESS") -> str:
    """Where to write the next version: over the older one, so that a failed run never harms the newest."""
    latest = latest_slot(spark, folder, done)
    return f"{folder}/b" if latest and latest.endswith("/a") else f"{folder}/a"


def new_version(spark: SparkSession, name: str, source: str, done: str = "_SUCCESS") -> str:
    """The folder for the next version of what a job keeps about the tables in ``source``; write it in overwrite mode."""
    return other_slot(spark, kept_dir(spark, name, source), done)


def latest_version(spark: SparkSession, name: str, source: str, done: str = "_SUCCESS") -> str | None:
    """The newest version that holds the file ``done``, or None."""
    return latest_slot(spark, kept_dir(spark, name, source), done)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings where the session leaves them unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    except ValueError:
        return 200


#: Folders that ``materialize`` wrote in this process, by the files they hold.
_written: dict[str, str] = {}


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the work root and read it back.

    This cuts the plan lineage like a reliable checkpoint, but computes the
    plan only once (an eager ``checkpoint`` without caching computes it twice)
    and the result is column-pruned on every later read.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    _written[path.rsplit("/", 1)[-1]] = path
    return spark.read.schema(df.schema).parquet(path)


def discard(df) -> None:
    """Delete the folders behind a table that ``materialize`` wrote in this process.

    Call it when the last reader of the table has finished.  Tables from anywhere
    else are left alone.
    """
    jvm = df.sparkSession._jvm
    conf = df.sparkSession._jsc.hadoopConfiguration()
    for folder in {f.rsplit("/", 2)[-2] for f in df.inputFiles()}:
        path = _written.pop(folder, None)
        if path:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
