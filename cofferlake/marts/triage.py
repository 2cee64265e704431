"""A model that ranks new fraud alerts, trained on historical analyst dispositions."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from cofferlake.concurrency import run_concurrently
from cofferlake.functions.clock import utc_date
from cofferlake.functions.expressions import date_literal, to_columns

_BOOKING_HOUR_EXPR = "pmod(floor(unix_seconds(booked_at) / 3600), 24)"

# Use only features available when an alert is raised. Transaction status is excluded to avoid
# target leakage: it may change as a result of the analyst's decision.
FEATURES = {
    "rule": "coalesce(fraud_rule_code, '')",
    "score": "double(coalesce(alert_score, 0.5))",
    "is_unscored": "double(alert_score IS NULL)",
    "log_amount": "log1p(double(abs(transaction_amount)))",
    "channel": "coalesce(channel_code, '')",
    "presentment": "coalesce(string(is_card_present), '')",
    "is_night": f"double({_BOOKING_HOUR_EXPR} < 6)",
}

# Feature hashing needs no vocabulary, so codes unseen in training need no special handling. Most
# buckets stay empty, which makes Spark warn of a singular matrix and use its fallback solver.
_NUM_HASHED_FEATURES = 256

# Ridge penalty strength as an equivalent number of alerts, so regularisation weakens as the training set grows.
_PRIOR_ALERTS = 10


def label_alerts(alerts: DataFrame, cut_off: date) -> DataFrame:
    """Add features and ``label`` to alerts decided before the cut-off (``is_training``) or raised since (``is_new``)."""
    cut_off_expr = date_literal(cut_off)
    return alerts.selectExpr(
        "transaction_id",
        "alert_no",
        "fraud_rule_code",
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        "IF(is_final, double(is_confirmed_fraud IS TRUE), NULL) AS label",
        f"(is_final AND {utc_date('dispositioned_at')} < {cut_off_expr}) IS TRUE AS is_training",
        f"({utc_date('alerted_at')} >= {cut_off_expr}) IS TRUE AS is_new",
    ).filter("is_training OR is_new")


def _hash_features(alerts: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(alerts)


@dataclass(frozen=True)
class TriageModel:
    """A logistic regression model. If the training data lacks either class, nothing is fitted and all alerts score 0.5."""

    regression: GeneralizedLinearRegressionModel | None

    @classmethod
    def train(cls, training_alerts: DataFrame) -> "TriageModel":
        """Fit by iteratively reweighted least squares (IRLS), which needs only a few passes over the data."""
        alert_count, fraud_count = training_alerts.agg(
            *to_columns("count(*)", "count_if(label = 1)")
        ).first()
        if not 0 < fraud_count < alert_count:
            return cls(None)
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=_PRIOR_ALERTS / alert_count,
            tol=1e-4,
            predictionCol="fraud_probability",
        )
        return cls(estimator.fit(_hash_features(training_alerts)))

    @classmethod
    def load(cls, path: str) -> "TriageModel":
        return cls(GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        if self.regression is not None:
            self.regression.save(path)

    def score(self, alerts: DataFrame) -> DataFrame:
        """Add a ``fraud_probability`` column."""
        if self.regression is None:
            return alerts.selectExpr("*", "0.5D AS fraud_probability")
        return self.regression.transform(_hash_features(alerts)).drop("features")


def evaluate_ranking(scored: DataFrame) -> dict[str, float]:
    """Compute ROC AUC on the labelled alerts for both the model and the raw alert score."""
    labelled = scored.filter("label IS NOT NULL")

    def compute_auc(score_column: str) -> float:
        return BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
            labelled
        )

    model_auc, baseline_auc, alert_count = run_concurrently(
        scored.sparkSession,
        lambda: compute_auc("fraud_probability"),
        lambda: compute_auc("score"),
        labelled.count,
    )
    return {
        "decided_alerts": alert_count,
        "model_auc": model_auc,
        "alert_score_auc": baseline_auc,
    }
