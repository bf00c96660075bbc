"""Spark session settings the jobs are designed around."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting), ANSI semantics, UTC so that
# zone-less timestamps never shift, and removal of checkpoint files that are
# no longer referenced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults, e.g. ``spark.sql.shuffle.partitions``
    sized to the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming progress and lineage cuts live below it. It is read from the
    session's ``spark.checkpoint.dir``, which stays the same across
    applications, so a restarted stream finds its progress. Where it is
    unset, a folder below the warehouse (shared storage on a cluster) is used,
    never a machine-local one. The context gets it as checkpoint folder (for
    ``DataFrame.checkpoint``) if it has none.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
