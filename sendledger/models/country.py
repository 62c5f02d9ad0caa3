"""Campaign country inference from the words in tracking codes."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.config import CURRENT_SOURCE, DEFAULT_CONFIG, CountryRules
from sendledger.functions.numbers import coalesce_zero
from sendledger.operators.cleaning import resolve_country
from sendledger.operators.joins import null_safe_join
from sendledger.sources.scratch import materialize, materialize_all

# Pseudo-count, in campaigns, that smooths each word's country distribution toward the prior to downweight rare words.
_SMOOTHING = 2.0


def infer_campaign_country(
    crm_df: DataFrame, score_from: date, rules: CountryRules = DEFAULT_CONFIG.countries
) -> DataFrame:
    """Predict the country of each campaign that started on or after ``score_from`` or matches no naming rule.

    A naive Bayes model is trained on the remaining ``crm_monthly`` campaigns. Its features are tracking code
    words, brands and channels, never campaign names or delivery labels. Words are stored one per row, so a
    campaign may have any number of them.
    """
    sends_df = materialize(
        resolve_country(
            crm_df.dropna(subset=["campaign", "month"]),
            CURRENT_SOURCE,
            "delivery_label",
            rules,
        ).select("campaign", "month", "country", "tracking_code", "brand", "channel")
    )
    rule_country = F.min(F.nullif(F.col("country"), F.lit(rules.default)))
    is_training = rule_country.isNotNull() & (F.min("month") < score_from)
    campaigns_df, words_df = materialize_all(
        sends_df.groupBy("campaign").agg(
            rule_country.alias("rule_country"), is_training.alias("teaches")
        ),
        _extract_campaign_words(sends_df),
    )
    train_df = campaigns_df.filter("teaches")
    scoring_df = campaigns_df.filter(~F.col("teaches")).drop("teaches")

    # Safe to collect: only the few countries defined by the rules can occur.
    class_counts = dict(train_df.groupBy("rule_country").count().collect())
    if not class_counts:
        null_predictions = {
            "predicted_country": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return scoring_df.withColumns(null_predictions)
    priors = {
        country: count / sum(class_counts.values())
        for country, count in sorted(class_counts.items())
    }

    log_ratios_df = _sum_log_likelihood_ratios(
        words_df, words_df.join(train_df, "campaign"), priors
    )
    scores = [
        math.log(prior) + coalesce_zero(f"lift_{index}")
        for index, prior in enumerate(priors.values())
    ]
    max_score = F.array_max(F.array(*scores))
    predicted_country = F.coalesce(
        *(F.when(score == max_score, country) for score, country in zip(scores, priors))
    )
    confidence = 1 / sum(F.exp(score - max_score) for score in scores)
    return scoring_df.join(log_ratios_df, "campaign", "left").select(
        *scoring_df.columns,
        predicted_country.alias("predicted_country"),
        confidence.alias("confidence"),
    )


def _extract_campaign_words(sends_df: DataFrame) -> DataFrame:
    code_words = F.split(
        F.coalesce("tracking_code", F.lit("")), r"%7[Cc]|[^\p{L}\p{N}]"
    )
    attribute_words = F.array(
        *(F.concat(F.lit(f"{name}:"), F.trim(name)) for name in ("brand", "channel"))
    )
    return (
        sends_df.select(
            "campaign", F.explode(F.concat(code_words, attribute_words)).alias("word")
        )
        .filter(F.col("word") != "")
        .withColumn("word", F.lower("word"))
        .distinct()
    )


def _sum_log_likelihood_ratios(
    words_df: DataFrame, labelled_words_df: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Sum the smoothed log-likelihood ratios of each campaign's words, with one column per country."""
    log_ratios = {
        f"lift_{index}": F.log(
            (F.count_if(F.col("rule_country") == country) / prior + _SMOOTHING)
            / (F.count("*") + _SMOOTHING)
        )
        for index, (country, prior) in enumerate(priors.items())
    }
    vocabulary_df = labelled_words_df.groupBy("word").agg(
        *(log_ratio.alias(name) for name, log_ratio in log_ratios.items())
    )
    matched_words_df = null_safe_join(words_df, vocabulary_df, ["word"])
    return matched_words_df.groupBy("campaign").agg(
        *(F.sum(name).alias(name) for name in log_ratios)
    )
