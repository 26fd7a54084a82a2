"""Quality of the clusterings of applications, employees and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models
from . import credit_models, people_models, sales_forecasts
from .credit import applications
from .sales import customer_profile


def cluster_quality(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Silhouette, Davies-Bouldin index, mean squared distance and grade of each clustering.

    All members count, in the space in which their clusters were formed.
    """
    features = credit_models.CLUSTER_FEATURES
    scaled, _ = models.standardize(applications(spark, base), features, population=True, fill=0.0)
    columns = [f"z_{c}" for c in features]
    by_feature, centers, _ = models.kmeans_cluster(scaled.select("application_id", *columns), columns, 5, seed)
    buyers = customer_profile(spark, base).filter(F.col("tickets") > 0).select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in sales_forecasts.CUSTOMER_FEATURES])
    runs = {
        "applications": (by_feature, columns, centers),
        "staff": models.component_clusters(people_models.turnover_frame(spark, base), "employee_id", people_models.CLUSTER_FEATURES, seed=seed),
        "customers": models.component_clusters(buyers, "customer_id", sales_forecasts.CUSTOMER_FEATURES, seed=seed),
    }
    rows = []
    for run, (members, space, centres) in runs.items():
        quality = models.cluster_quality(members, space, centres)
        count, clusters = members.agg(F.count(F.lit(1)), F.count_distinct("cluster")).first()
        rows.append((run, count, clusters, *[quality[c] for c in ("silhouette", "davies_bouldin", "mean_squared_distance")],
                     models.grade_clusters(quality)))
    return spark.createDataFrame(rows, "run string, members bigint, clusters int, silhouette double, davies_bouldin double, "
                                       "mean_squared_distance double, grade string")
