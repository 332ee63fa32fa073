"""Stored results that are replaced as a whole, without disturbing their readers.

Every version has a folder of its own. The pointer, a small table beside them,
names a version once it is complete, so a stopped write is never read and a
reader of the version before finishes what it began. Old versions stay until
someone who knows that nobody reads them removes their folders.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``rows`` as the newest version of the result at ``path`` and return the stored rows."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    folder = f"{path}/version={version}"
    rows.write.partitionBy(*partition_by).parquet(folder)
    spark = rows.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{path}/pointer")
    return spark.read.schema(rows.schema).parquet(folder)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the result at ``path``; None if there is none yet."""
    try:
        newest = spark.read.schema("version string").parquet(f"{path}/pointer").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.parquet(f"{path}/version={newest}")


def day_digests(rows: DataFrame, day: str) -> DataFrame:
    """One digest per day over all columns of its rows, whatever their order. Equal rows of a day must be dropped before."""
    return rows.groupBy(F.col(day).alias("day")).agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*rows.columns)).alias("digest"))


def first_changed_day(digests: DataFrame, before: DataFrame | None) -> dt.date | None:
    """The earliest day whose digest differs between two tables of digests, or that only one of them has."""
    if before is None:
        return digests.agg(F.min("day")).first()[0]
    names = ["day", "rows", "digest"]
    now, then = digests.where("day is not null").select(names), before.where("day is not null").select(names)
    return now.exceptAll(then).unionAll(then.exceptAll(now)).agg(F.min("day")).first()[0]
