"""The medals of delivered entries over time.

A correction replaces an entry's medal. The history keeps what it replaced, so
that a report can be rebuilt as it stood on any date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.plans.ingest import ENTRY_KEY


def entry_medal_history(valid: DataFrame) -> DataFrame:
    """One row per version of an entry's medal, from the valid delivered rows.

    ``athlete_id, games, event, version, medal, valid_from, valid_to,
    deliveries``. A version begins when the medal differs from the delivery
    before; a medal that returns is a new version, and no medal is a value
    like any other. The current version has no ``valid_to``. The same line
    sent again only raises ``deliveries``.
    """
    own = Window.partitionBy(*ENTRY_KEY).orderBy("received_at", "line_id", "medal")
    medal = F.struct("medal")
    begins = ~F.coalesce(F.lag(medal).over(own).eqNullSafe(medal), F.lit(False))
    return (
        valid.select(*ENTRY_KEY, "received_at", "line_id", "medal")
        .withColumn("begins", begins.cast("int"))
        .withColumn("version", F.sum("begins").over(own).cast("int"))
        .groupBy(*ENTRY_KEY, "version")
        .agg(
            F.first("medal").alias("medal"),
            F.min("received_at").alias("valid_from"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*ENTRY_KEY).orderBy("version")))
        .select(*ENTRY_KEY, "version", "medal", "valid_from", "valid_to", "deliveries")
    )


def medals_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Every entry known at ``moment`` with the medal it had then.

    A version holds from ``valid_from`` up to, but not at, ``valid_to``.
    """
    held = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return history.where(held).select(*ENTRY_KEY, "medal")
