"""A hazard classifier: predicts an object's hazard flag from its physical features.

One row per object (partial aggregation folds each object's approaches,
including a very frequent object, before the shuffle): mean magnitude, largest
diameter estimate, mean finite velocity and closest miss distance, with the
label "flagged hazardous on most of its rows" (flags can differ between rows
of one object, so a single flagged row is a noisy label). A Spark ML pipeline (imputer, assembler,
scaler, logistic regression) is fitted on a deterministic hash split of the
objects and scored on all of them; the held-out area under the ROC curve
measures it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["magnitude", "diameter_m", "velocity_kmh", "log_miss_km"]
# One object in this many is held out for evaluation.
HOLDOUT_BUCKETS = 5


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def object_features(obs: DataFrame) -> DataFrame:
    """Per-object features and label (NULL when no row carries a flag)."""
    return (
        obs.where(F.col("neo_id").isNotNull())
        .groupBy("neo_id")
        .agg(
            F.avg(_finite(F.col("absolute_magnitude_h"))).alias("magnitude"),
            F.max(_finite(F.col("estimated_diameter_max_meters"))).alias("diameter_m"),
            F.avg(_finite(F.col("relative_velocity_kmh"))).alias("velocity_kmh"),
            F.min(_finite(F.col("miss_distance_km"))).alias("closest_km"),
            F.avg(F.col("is_potentially_hazardous").cast("double")).alias("hazard_share"),
        )
        .withColumn("log_miss_km", F.log1p(F.greatest(F.col("closest_km"), F.lit(0.0))))
        .withColumn("hazardous", F.col("hazard_share") >= 0.5)
        .withColumn("label", F.col("hazardous").cast("double"))
        .withColumn("held_out", (F.abs(F.xxhash64("neo_id")) % HOLDOUT_BUCKETS) == 0)
    )


def pipeline() -> Pipeline:
    imputed = [f"{c}_filled" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


@dataclass
class HazardModel:
    model: PipelineModel
    held_out_auc: float
    held_out_accuracy: float
    base_rate_accuracy: float


def fit(features: DataFrame) -> HazardModel:
    """Fit on labelled objects outside the held-out buckets; evaluate on the held-out ones."""
    labelled = features.where(F.col("label").isNotNull())
    model = pipeline().fit(labelled.where(~F.col("held_out")))
    test = model.transform(labelled.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    stats = test.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("rate"),
    ).first()
    rate = stats["rate"] or 0.0
    return HazardModel(model, auc, stats["accuracy"] or 0.0, max(rate, 1 - rate))


def score(model: HazardModel, features: DataFrame) -> DataFrame:
    """neo_id, hazard probability, predicted flag, known flag, whether held out."""
    scored = model.model.transform(features)
    return scored.select(
        "neo_id",
        vector_to_array("probability")[1].alias("hazard_probability"),
        (F.col("prediction") == 1.0).alias("predicted_hazardous"),
        F.col("hazardous").alias("flagged_hazardous"),
        "held_out",
    )
