"""Session helpers: where durable intermediate data goes, and a local session for tests."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


# Private folders of local sessions that had no checkpoint folder configured.
_LOCAL_DIRS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, stream state and job outputs.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh private folder, which is then recorded in
    the session so every later call agrees.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(id(spark.sparkContext))
    if path:
        return path.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so checkpoints and job outputs survive the loss of an executor"
        )
    path = tempfile.mkdtemp(prefix="confsift-")
    spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    _LOCAL_DIRS[id(spark.sparkContext)] = path
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder, and return it."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


# Version of the state and output layout of the jobs. Raise it when a job's stream state
# or outputs change shape, so that a new version starts from fresh folders instead of
# resuming from state it cannot read.
LAYOUT_VERSION = 5


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder under the work folder for one job over the given inputs.

    Stable names let a stopped streaming job or a resumable batch job find its own
    state again when it is started over the same inputs.
    """
    full = (i if "://" in i or i.startswith("catalog:") else os.path.abspath(i) for i in inputs)
    digest = hashlib.sha1("\x00".join(full).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}-v{LAYOUT_VERSION}/{digest}"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for (tests, laptops)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("confsift")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
