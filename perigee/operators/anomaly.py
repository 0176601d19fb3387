"""Statistical data-quality check: days whose volume or hazard mix departs from recent history.

For every observation date, the history is the dates with data among the
previous ``window`` calendar days. The history is built with an equi-join:
each day is exploded into the later days it is history for and joined on the
date, so no window function has to see the whole date range in one task. A
day is flagged when its row count or its hazardous share lies more than
``threshold`` standard deviations from the history mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_DAYS = 28
MIN_HISTORY_DAYS = 7
THRESHOLD = 3.0


def daily_volume(obs: DataFrame) -> DataFrame:
    return (
        obs.where(F.col("observation_date").isNotNull())
        .groupBy("observation_date")
        .agg(
            F.count(F.lit(1)).alias("total_observations"),
            F.avg(F.coalesce(F.col("is_potentially_hazardous").cast("double"), F.lit(0.0))).alias("hazardous_share"),
        )
    )


def volume_anomaly_days(obs: DataFrame, window: int = WINDOW_DAYS, threshold: float = THRESHOLD,
                        min_history: int = MIN_HISTORY_DAYS) -> DataFrame:
    """One row per date: its z-scores and whether it is anomalous.

    A date with fewer than ``min_history`` days of history is not judged: its z-scores
    and ``is_anomaly`` are NULL, and the reason says so.
    """
    days = daily_volume(obs)
    serves = days.select(
        F.explode(F.sequence(F.date_add("observation_date", 1), F.date_add("observation_date", window)))
        .alias("observation_date"),
        F.col("total_observations").alias("h_volume"),
        F.col("hazardous_share").alias("h_share"),
    )
    history = serves.groupBy("observation_date").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.avg("h_volume").alias("volume_mean"),
        F.stddev_samp("h_volume").alias("volume_std"),
        F.avg("h_share").alias("share_mean"),
        F.stddev_samp("h_share").alias("share_std"),
    )
    scored = days.join(history, "observation_date", "left").withColumn(
        "history_days", F.coalesce("history_days", F.lit(0)))
    judged = F.col("history_days") >= min_history

    def z(value: str, mean: str, std: str):
        return F.when(F.col(std) > 0, (F.col(value) - F.col(mean)) / F.col(std)).otherwise(
            F.when(F.col(value) == F.col(mean), F.lit(0.0))
        )

    scored = scored.withColumn("volume_z", z("total_observations", "volume_mean", "volume_std")).withColumn(
        "hazard_z", z("hazardous_share", "share_mean", "share_std")
    )
    volume_off = F.coalesce(F.abs("volume_z") > threshold, F.col("volume_z").isNull())
    hazard_off = F.coalesce(F.abs("hazard_z") > threshold, F.col("hazard_z").isNull())
    reason = F.concat_ws(
        ", ",
        F.when(volume_off, F.lit("volume")),
        F.when(hazard_off, F.lit("hazard mix")),
    )
    return scored.select(
        "observation_date", "total_observations", "hazardous_share", "history_days",
        F.when(judged, F.col("volume_z")).alias("volume_z"), F.when(judged, F.col("hazard_z")).alias("hazard_z"),
        F.when(judged, volume_off | hazard_off).alias("is_anomaly"),
        F.when(~judged, F.lit("not judged: too little history")).when(volume_off | hazard_off, reason).alias("reason"),
    )
