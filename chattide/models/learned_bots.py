"""Supervised bot detection from moderator labels, for cases where no single feature is enough."""

from itertools import combinations_with_replacement

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.times import utc_timestamp_literal
from chattide.models.bots import BOT_SCORE_THRESHOLD, score_accounts
from chattide.models.linear import DEFAULT_SPLIT, fit_linear_predictor
from chattide.operators.joins import union_by_name
from chattide.operators.ranking import last_per_key
from chattide.sources.tables import read_messages, read_table
from chattide.workspace import materialize

_BASE_FEATURES = (
    "regularity",
    "repetition",
    "channels / messages",
    "log10(channels)",
    "log10(messages)",
)
# Use a degree-2 polynomial expansion, since feature interactions are what identify a bot.
_FEATURES = {
    f"feature_{index}": " * ".join(f"({factor})" for factor in factors)
    for index, factors in enumerate(
        (
            *combinations_with_replacement(_BASE_FEATURES, 1),
            *combinations_with_replacement(_BASE_FEATURES, 2),
        )
    )
}


def classify_accounts(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each chatter's `bot_probability`, `is_bot` and training label, if any.

    Trains a logistic regression on all labelled chatters with messages, using the latest label for
    each. Falls back to the unsupervised `bot_score` unless both classes are present.
    """
    latest_labels = last_per_key(labels, ["user_id"], ["labelled_at", "label_id"])
    accounts = materialize(
        score_accounts(messages).join(
            latest_labels.selectExpr("user_id", "is_bot AS labelled_bot"),
            "user_id",
            "left",
        )
    ).withColumns({name: F.expr(formula) for name, formula in _FEATURES.items()})
    train_df = accounts.selectExpr(*_FEATURES, "double(labelled_bot) AS label").dropna()
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.0001)
    log_odds = fit_linear_predictor(estimator, train_df, list(_FEATURES))
    probability = F.col("bot_score") if log_odds is None else 1 / (1 + F.exp(-log_odds))
    return accounts.select(
        "user_id",
        "messages",
        "labelled_bot",
        probability.alias("bot_probability"),
        (probability >= BOT_SCORE_THRESHOLD).alias("is_bot"),
    )


def learned_bot_scores(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT
) -> DataFrame:
    """Train a bot classifier on labels from before `split` and score logged and imported chatters."""
    imported_messages = read_table(spark, data_dir, schemas.IMPORTED_MESSAGES)
    imported_messages = imported_messages.withColumn(
        "event_id", F.col("import_id").cast("string")
    )
    labels = read_table(spark, data_dir, schemas.CHATTER_LABELS)
    train_labels = labels.filter(F.col("labelled_at") < utc_timestamp_literal(split))
    return classify_accounts(
        union_by_name(read_messages(spark, data_dir), imported_messages), train_labels
    )
