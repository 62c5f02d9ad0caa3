"""Click rate prediction from features known before a send goes out."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import ratio
from sendledger.operators.crm import MONTHLY_KEY
from sendledger.sources.scratch import materialize

# Feature hashing bounds the model size regardless of cardinality and allows a single-pass solver.
_NUM_HASHED_FEATURES = 1024
_REG_PARAM = 0.01
# Clip rates away from 0 and 1, where the logit is undefined.
_RATE_CLIP_EPSILON = 0.001


def predict_click_rate(crm_df: DataFrame, score_from: date) -> DataFrame:
    """Train on ``crm_monthly`` rows before ``score_from`` and return actual and predicted click rates for the rest.

    The model is a linear regression on the logit of the click rate. Its features are execution type, channel,
    brand and the tracking code's source, medium and theme. It predicts 0 if there is no training data.
    """
    clicks = F.col("unique_click")
    delivered = F.col("delivered")
    sends_df = materialize(
        crm_df.filter(
            F.col("month").isNotNull() & (delivered > 0) & clicks.between(0, delivered)
        ).select(*MONTHLY_KEY, ratio(clicks, delivered).alias("actual_rate"))
    )
    train_df = sends_df.filter(F.col("month") < score_from)
    scoring_df = sends_df.filter(F.col("month") >= score_from)
    if train_df.isEmpty():
        return scoring_df.withColumn("predicted_rate", F.lit(0.0))

    clipped_rate = F.least(
        F.greatest("actual_rate", F.lit(_RATE_CLIP_EPSILON)),
        F.lit(1 - _RATE_CLIP_EPSILON),
    )
    labelled_df = _add_features(train_df).withColumn(
        "label", F.log(clipped_rate / (1 - clipped_rate))
    )
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(labelled_df)
    predicted_rate = 1 / (1 + F.exp(-F.col("prediction")))
    return model.transform(_add_features(scoring_df)).select(
        *sends_df.columns, predicted_rate.alias("predicted_rate")
    )


def _add_features(sends_df: DataFrame) -> DataFrame:
    code_parts = F.split("tracking_code", r"_|%7[Cc]")
    raw_features = {
        **{name: F.col(name) for name in ("execution_type", "channel", "brand")},
        **{
            name: F.get(code_parts, index)
            for index, name in enumerate(("source", "medium", "theme"))
        },
    }
    feature_columns = {
        f"_{name}": F.lower(F.trim(feature)) for name, feature in raw_features.items()
    }
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(sends_df.withColumns(feature_columns))
