"""Metrics of fixed scores and predictions, each one aggregate pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ml import auc_with_ties
from quarry.operators.ordering import running_sum_before


def classification_metrics(scored: DataFrame, label: str = "label", score: str = "score",
                           threshold: float = 0.5) -> DataFrame:
    """Positives, negatives, accuracy, error and exact area under ROC (ties half)."""
    pred = (F.col(score) >= threshold).cast("int")
    base = scored.agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives"),
        F.avg((pred == F.col(label)).cast("double")).alias("accuracy"))
    auc = auc_with_ties(scored, label, score).first()[0]
    b = base.first()
    spark = scored.sparkSession
    return spark.createDataFrame([(b.positives, b.negatives, b.accuracy, None if b.accuracy is None else 1 - b.accuracy, auc)],
                                 "positives bigint, negatives bigint, accuracy double, error double, auc double")


def regression_metrics(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """Rows, RMSE, MAE and R squared (NULL when the target is constant)."""
    d = scored.where(F.col(target).isNotNull()).select(
        F.col(target).cast("double").alias("y"), F.col(prediction).cast("double").alias("p"))
    r = F.col("y") - F.col("p")
    return d.agg(
        F.count("*").alias("rows"), F.sqrt(F.avg(r * r)).alias("rmse"), F.avg(F.abs(r)).alias("mae"),
        F.when(F.var_pop("y") > 0, 1 - F.sum(r * r) / (F.var_pop("y") * F.count("*"))).alias("r2"))


def roc_points(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """False and true positive rate at every distinct score, and at infinity.
    A rate is NULL when its class has no rows. Rows are reduced to one per score
    before the running sums, which are range-partitioned."""
    per = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    below = running_sum_before(per, "threshold", "pos").withColumnRenamed("before", "pos_below")
    below = running_sum_before(below, "threshold", "neg").withColumnRenamed("before", "neg_below")
    total = per.agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).first()

    def share(n: int | None, under: Column) -> Column:
        return F.lit(None).cast("double") if not n else (F.lit(n) - under) / F.lit(float(n))

    top = scored.sparkSession.createDataFrame([(float("inf"),)], "threshold double")
    return below.select("threshold", share(total.neg, F.col("neg_below")).alias("fpr"),
                        share(total.pos, F.col("pos_below")).alias("tpr")).unionByName(
        top.select("threshold", share(total.neg, F.lit(total.neg)).alias("fpr"), share(total.pos, F.lit(total.pos)).alias("tpr")))
