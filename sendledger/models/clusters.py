"""Campaign clustering by performance metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import ratio, decimal_sum_or_zero
from sendledger.sources.scratch import materialize

_FEATURES = ["log_delivered", "open_rate", "click_rate"]


def cluster_campaigns(
    crm_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster ``crm_monthly`` campaigns with k-means on standardized log deliveries, open rate and click rate.

    Campaigns with no deliveries, or with open or click counts out of range, are excluded.
    """
    delivered = F.col("delivered")
    opens = F.col("unique_opened")
    clicks = F.col("unique_click")
    features_df = materialize(
        crm_df.dropna(subset=["campaign"])
        .groupBy("campaign")
        .agg(
            *(
                decimal_sum_or_zero(name).alias(name)
                for name in ("delivered", "unique_opened", "unique_click")
            )
        )
        .filter(
            (delivered > 0) & opens.between(0, delivered) & clicks.between(0, delivered)
        )
        .select(
            "campaign",
            F.log(delivered).alias("log_delivered"),
            ratio(opens, delivered).alias("open_rate"),
            ratio(clicks, delivered).alias("click_rate"),
        )
    )
    # Spark's k-means fails with fewer than two distinct points.
    if features_df.select(*_FEATURES).distinct().limit(2).count() < 2:
        return features_df.withColumn("cluster_id", F.lit(0))
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*features_df.columns, "cluster_id")
    )
