"""Model-based jobs: the hazard classifier and the volume anomaly check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perigee.jobs.common import prepare
from perigee.operators import anomaly, hazard_model
from perigee.plans.workspace import cut_lineage, new_folder
from perigee.sources import tables


def hazard_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hazard classifier, store model and held-out metrics, score every object."""
    prepare(spark)
    features = hazard_model.object_features(tables.observations(spark, data_dir))
    features = cut_lineage(features)
    fitted = hazard_model.fit(features)
    folder = new_folder(spark, "hazard-model")
    fitted.model.write().overwrite().save(f"{folder}/model")
    spark.createDataFrame(
        [(fitted.held_out_auc, fitted.held_out_accuracy, fitted.base_rate_accuracy)],
        "held_out_auc double, held_out_accuracy double, base_rate_accuracy double",
    ).write.mode("overwrite").parquet(f"{folder}/metrics")
    return hazard_model.score(fitted, features)


def volume_anomaly_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose volume or hazard mix departs from the previous four weeks."""
    prepare(spark)
    return anomaly.volume_anomaly_days(tables.observations(spark, data_dir))


