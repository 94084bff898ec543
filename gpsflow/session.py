"""Session helpers: the shared work folder and a local session for tools and tests."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: the session's checkpoint directory.

    Jobs write intermediate and output tables under it, so lineage is cut on
    storage that every executor can reach.  It must be configured
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # a single-machine session has no shared storage to name: use a folder of its own
        folder = tempfile.mkdtemp(prefix="gpsflow-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path for a named output table (reruns replace it)."""
    return os.path.join(shared_folder(spark), "gpsflow", *parts)


def job_path(spark: SparkSession, job: str, folder: str) -> str:
    """A job's own place for the tables of ``folder``: the same on every run, so that a rerun finds what it stored."""
    key = hashlib.blake2b(folder.rstrip("/").encode(), digest_size=6).hexdigest()
    return output_path(spark, job, f"{os.path.basename(folder.rstrip('/'))}-{key}")


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether there is a file or folder ``path`` (with ``folder``, whether it is a folder) on any storage Spark reaches."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and (not folder or files.getFileStatus(place).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace the small file ``path`` in one step: a reader finds the old text or the new one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target, fresh = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fresh.getFileSystem(conf).create(fresh)
    out.write(bytearray(text.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fresh.getFileSystem(conf).getUri(), conf).rename(fresh, target, options)


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return os.path.join(shared_folder(spark), "gpsflow", *parts, uuid.uuid4().hex)


def local_session(cores: int = 8, app: str = "gpsflow", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for command-line runs and tests (UI off, adaptive execution on)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(cores))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
