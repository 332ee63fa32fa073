"""Session and storage-location helpers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

_SHARED_SUBDIR = "factlens"


def build_session(app_name: str = "factlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs rely on.

    Time zone is pinned to UTC (all feeds carry UTC instants), AQE is on so
    joins can switch to broadcast and skewed partitions get split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf_value(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.sparkContext.getConf().get(key, None)
    except Exception:  # Spark Connect sessions have no SparkContext
        value = None
    if not value:
        try:
            value = spark.conf.get(key, None)
        except Exception:
            value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored job results.

    Taken from ``spark.checkpoint.dir``, which a cluster must set. A local
    session without it uses a folder under its warehouse location.
    """
    base = _conf_value(spark, "spark.checkpoint.dir")
    if not base:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_checkpoints"
        try:
            spark.sparkContext.setCheckpointDir(base)
        except Exception:
            pass
    return base.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Location of a stored result (table, export or stream state) by name."""
    return "/".join([shared_dir(spark), _SHARED_SUBDIR, *parts])


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def store_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Location of a stored result derived from one source folder.

    Stored tables are kept apart per source folder (a short digest of its
    path), so loads of different datasets never mix.
    """
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return output_path(spark, *parts, f"source={tag}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike local ones.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
