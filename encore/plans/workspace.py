"""Where stored stage tables live.

Stage tables (dictionaries, samples, neighbour tables, saved models)
are written under a shared folder so that serving jobs, restarts and
lost executors all see the same copy. The folder is the session's
``spark.encore.workspace`` setting when given, else a subfolder of the
cluster's ``spark.checkpoint.dir``. Only a local session with neither
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.encore.workspace"
#: Raised when a stored table or a stream's progress changes its meaning, so that older copies are not taken up.
LAYOUT = 3


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key)
    except Exception:
        v = None
    return v or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if missing.

    On a cluster the folder must come from spark.checkpoint.dir; a local
    session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="encore-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path, the same from every working folder."""
    fs, hpath = _file_system(spark, path)
    return fs.makeQualified(hpath).toString()


def feed_version(spark: SparkSession, path: str) -> str:
    """Identifies the present content of a feed by its files' names, sizes and times of change."""
    fs, hpath = _file_system(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:12]


class Workspace:
    """Named stage-table paths for one input data folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        base = _conf(spark, WORKSPACE_CONF)
        if base is None:
            ckpt = checkpoint_dir(spark)
            parent = ckpt.rstrip("/")
            # Spark puts each context's checkpoints in a UUID subfolder; keep
            # stage tables next to it so they outlive the session.
            if _conf(spark, "spark.checkpoint.dir"):
                parent = _conf(spark, "spark.checkpoint.dir").rstrip("/")
            base = f"{parent}/encore-workspace"
        key = hashlib.sha1(f"{_qualified(spark, data_dir)}|{LAYOUT}".encode("utf-8")).hexdigest()[:12]
        checkpoint_dir(spark)
        return cls(f"{base.rstrip('/')}/{key}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"
