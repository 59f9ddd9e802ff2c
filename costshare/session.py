"""Spark session settings and the shared folder for state and outputs.

Jobs that write (reports, state tables, stream checkpoints, landed files)
put their output under the folder the cluster names in ``spark.checkpoint.dir``,
which must be storage every executor can reach. A local session without that
setting gets a fresh temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "costshare", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    UTC session time; adaptive execution, which coalesces small shuffle
    partitions, splits skewed join partitions and turns joins with a
    measured-small side into broadcast joins; RocksDB for streaming state
    (line deduplication keeps a key per distinct line, which outgrows memory);
    the UI off. For large inputs set ``shuffle_partitions`` high and let
    adaptive execution merge partitions down to the advisory size.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        # Workbooks travel to the decoder in Arrow batches; cap them by bytes,
        # not only by record count, as one upload can be many megabytes.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        # Listing many files or folders runs a Spark job of one task per
        # path by default (up to 10,000), which costs small batches most of their time.
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if value:
        return value
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. Only a local session without it gets a
    temporary folder of its own, which also becomes its checkpoint folder.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; jobs need a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="costshare-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    return root


# Tasks Spark may use to list the files or folders of one read.
LISTING_TASKS = 64


def default_parallelism(spark: SparkSession) -> int:
    """Number of task slots of the cluster (cores), for explicit fan-outs."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local file system calls."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
