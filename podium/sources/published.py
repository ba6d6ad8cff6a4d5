"""Tables that one job publishes and later jobs, in any session, read.

A published table lives in one folder: ``versions`` lists what was published,
``tables`` holds the last few versions. A version is listed only after it has
been written in full, so readers never see half a table, and a failed run
leaves the version before it in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Versions that stay readable; the oldest one makes room for the next.
KEPT_VERSIONS = 3


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the latest version under ``root``; 0 if there is none."""
    try:
        listed = spark.read.schema("version bigint").parquet(f"{root}/versions")
        return listed.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def _table(root: str, version: int) -> str:
    return f"{root}/tables/{version % KEPT_VERSIONS}"


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version under ``root`` and return what was written.

    One job publishes to a folder at a time; any number may read meanwhile.
    """
    spark = df.sparkSession
    version = current_version(spark, root) + 1
    df.write.mode("overwrite").parquet(_table(root, version))
    spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{root}/versions")
    return read_published(spark, root)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The latest version under ``root``; an error if nothing was published."""
    version = current_version(spark, root)
    if not version:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return spark.read.parquet(_table(root, version))
