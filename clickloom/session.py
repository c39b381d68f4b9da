"""Session helpers: the shared work folder and a session builder for local runs.

Jobs that cut lineage, write intermediate tables or keep streaming checkpoints do so
under the folder the cluster names in ``spark.checkpoint.dir``. The library only reads
that setting; only a session on a single machine falls back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session, falling back to the
    SparkContext checkpoint folder and then to ``clickloom-work`` in the user's home
    on the cluster's default file system. A session on one machine gets a temporary
    folder; a cluster whose default file system is local must name a folder itself.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = _default_root(spark)
        spark.conf.set(CHECKPOINT_CONF, root)
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def _default_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    home = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration()).getHomeDirectory()
    if home.toUri().getScheme() != "file":
        return f"{home}/clickloom-work"
    if context.master.startswith("local") and not context.master.startswith("local-cluster"):
        return tempfile.mkdtemp(prefix="clickloom-")
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        root = root or spark.conf.get(CHECKPOINT_CONF, None) or work_root(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work folder for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clickloom",
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    AQE coalesces small shuffles and splits skewed join partitions at run time;
    the session time zone is UTC so millisecond offsets map to the same hours
    everywhere; the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
