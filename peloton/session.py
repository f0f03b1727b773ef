"""Session helpers: shared work folders for lineage cuts and stored tables."""

from __future__ import annotations

import hashlib
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set by `spark.checkpoint.dir` or setCheckpointDir.

    Checkpoints, stream progress and job outputs without an explicit path go
    below it. Only a local-mode session without one gets a fresh folder of
    its own; on a cluster the setting is required.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a local folder is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="peloton-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return d.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/peloton/{name}-{uuid.uuid4().hex[:12]}"


def job_path(spark: SparkSession, name: str, folder: str) -> str:
    """The folder below the shared one where a job keeps what it publishes from one folder of tables.

    It is the same for every run, so that a run replaces what earlier ones published.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{shared.rstrip('/')}/peloton/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Python code run inside tasks (pandas functions) must be importable on the
    executors. Registering its module for pickling by value lets a job run
    even where the package is only on the driver's path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


#: Folders that this run has written. Nothing else is ever removed.
_made: set[str] = set()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a local or mounted file system; None for any other."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def written(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write df as Parquet to a folder that does not exist yet, and note the folder as made by this run."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    _made.add(path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder if this run wrote it; leave any other alone."""
    if path in _made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _made.discard(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result below the shared folder and return it as read from there.

    The written copy cuts the lineage: lost executors cost no recomputation
    of what came before it, and Spark knows its true size.
    """
    path = work_path(df.sparkSession, name)
    written(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
