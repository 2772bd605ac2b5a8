"""Spark session settings the warehouse relies on.

All event-time logic (UTC dates of timestamps, key text of timestamps) is
defined in UTC, so the session time zone must be UTC.  Adaptive query
execution stays on: it coalesces small shuffle partitions, converts joins to
broadcast joins only after measuring the materialised side, and splits skewed
join partitions (one loan or customer can hold a large share of the rows).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

UTC = "UTC"

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
SPARKS_LIMIT = "10485760b"
#: Spark compares its limit with compressed sizes.  Ids and dates take up to eighty
#: times that in the memory of the driver, which builds the table to broadcast.
BROADCAST_BYTES = "1048576b"

# Settings applied to sessions built here; on a shared cluster they are
# normally given by the job submission instead.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def warehouse_session(
    master: str | None = None,
    app_name: str = "ledgerloom",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session configured for the warehouse.

    ``checkpoint_dir`` is only applied when the cluster has not named one
    already in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable (shared) checkpoint folder of the session, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    return None


def use_utc(spark: SparkSession) -> SparkSession:
    """Run the session in UTC, the zone all warehouse dates and keys use, and
    broadcast only tables of up to ``BROADCAST_BYTES``, unless it has a limit of its own."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    if spark.conf.get(BROADCAST_LIMIT) == SPARKS_LIMIT:
        spark.conf.set(BROADCAST_LIMIT, BROADCAST_BYTES)
    return spark


def require_utc(spark: SparkSession) -> None:
    """Fail early when the session would render or bucket times outside UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        raise ValueError(
            f"session time zone is {zone!r}; the warehouse computes dates and keys in UTC"
        )
