"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import re
import tempfile
from hashlib import md5
import uuid

from pyspark.sql import SparkSession

from unitwise import __version__

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "unitwise", **conf: str) -> SparkSession:
    """SparkSession with adaptive execution on (runtime coalescing and skew-join splitting).

    Shuffles are cut into partitions of about 128 MB after each stage, whatever the initial
    ``spark.sql.shuffle.partitions``: set that high for large inputs (a few thousand for
    tens of terabytes) and adaptive execution merges the small ones. Skewed join partitions
    are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs write tables and checkpoints.

    The setting must name storage every executor can reach. Without it, a session on a single
    machine gets a new temporary folder; on a cluster that is an error.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="unitwise-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def input_run_dir(spark: SparkSession, job: str, path: str) -> str:
    """The folder under the work folder for a job on the files at ``path`` as they are now.

    It stays the same until files are added, removed or written anew, so a job that was stopped finds
    what it has finished, and never takes it for the result of other input.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size, found = fs.getContentSummary(p), fs.getFileStatus(p)
    state = f"{found.getPath()} {size.getLength()} {size.getFileCount()} {found.getModificationTime()} {__version__}"
    return f"{work_dir(spark)}/{job}/run-{md5(state.encode()).hexdigest()}"


def child_dir(parent: str | None, name: str) -> str | None:
    """``parent/name``, or None when there is no parent folder."""
    return None if parent is None else f"{parent.rstrip('/')}/{name}"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder), as the file system reports them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def size_shuffle_partitions(
    spark: SparkSession, path: str, target_bytes: int = 128 << 20, expansion: float = 4.0, minimum: int = 200
) -> int:
    """Set the initial shuffle partitions from the input size and return the number.

    Columnar files grow several times once decoded into rows (``expansion``); the initial
    count aims at ``target_bytes`` per partition so no task has to spill much, and adaptive
    execution merges partitions that turn out smaller. Never below ``minimum``.
    """
    n = max(minimum, int(input_bytes(spark, path) * expansion // target_bytes) + 1)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
