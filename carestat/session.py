"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "carestat") -> SparkSession:
    """A local session tuned for small runs: AQE on, UTC clock, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """For local sessions: use the configured checkpoint folder, or make a scratch one when none is set."""
    current = configured_checkpoint_dir(spark)
    if current:
        return require_checkpoint_dir(spark)
    path = tempfile.mkdtemp(prefix="carestat-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage (iterative components, model inputs, streaming stores)
    write there, so on a cluster it must be a folder every executor can reach; no
    machine-local fallback is made.
    """
    current = configured_checkpoint_dir(spark)
    if not current and spark.sparkContext.master.startswith("local"):
        # A local session is its own cluster: a scratch folder on this machine is shared by all its tasks.
        return ensure_checkpoint_dir(spark)
    if not current:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current
