"""Session helpers: the settings the jobs rely on, and the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in this package assumes. Jobs read them from the session;
# they are applied by ``build_session`` and by ``ensure_settings``.
REQUIRED_SETTINGS = {
    # Chain times are rendered in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Let the runtime coalesce small shuffles and split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "chaintables",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or get) a session configured for the jobs of this package."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(REQUIRED_SETTINGS)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_settings(spark: SparkSession) -> None:
    """Apply the settings the jobs assume to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder.
    It must be set by the deployment (or by tests); there is no local default.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df):
    """Cut lineage: write ``df`` to the shared checkpoint folder and read it back.

    Used where an expensive input feeds several branches of a plan (for
    example a per-bucket summary and the rows it is joined back to), so it is
    computed once and survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
