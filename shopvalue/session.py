"""Session helpers: a local session for tests and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "shopvalue", cores: int = 8,
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local-mode session with the settings the jobs expect.

    On a cluster the session is built by the deployment; these are the
    settings worth carrying over: UTC session time zone, AQE with partition
    coalescing and skew-join splitting, and a shared checkpoint folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir is not None:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the session setting; the SparkContext's own checkpoint directory
    is used when it was set directly.  Fails when neither is configured,
    because a machine-local fallback would not survive a lost executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set: configure a shared folder for checkpoints"
    )
