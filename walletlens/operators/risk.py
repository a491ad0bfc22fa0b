"""Liquidation risk model, used to validate the manually weighted behaviour proxy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.domain import MODEL_FEATURES
from walletlens.functions.numbers import double_literal
from walletlens.workspace import materialize

# Several features are highly correlated and liquidations are rare, so the model needs regularization.
_L2_PENALTY = 0.05


def liquidation_risk(
    training_wallets: DataFrame,
    wallets: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Fit a logistic regression of ``liquidated`` on the training wallets and predict each wallet's probability.

    Amounts span twenty orders of magnitude, so each feature gets a signed log transform. If the training set has
    only one class, every wallet gets that label; if it is empty, every wallet gets 0.
    """
    log_exprs = [
        f"sign({feature}) * log1p(least(abs({feature}), 1e300D))"
        for feature in features
    ]
    feature_vector = array_to_vector(F.array(*map(F.expr, log_exprs))).alias("features")
    training_data = materialize(
        training_wallets.select(
            feature_vector, F.col("liquidated").cast("double").alias("label")
        )
    )
    min_label, max_label = training_data.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return wallets.select(
            "user_wallet", F.lit(max_label or 0.0).alias("liquidation_risk")
        )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(training_data)
    # Send only the coefficients to the executors. The model's training summary references the SparkSession, which
    # cannot be serialized once it has observed any metric.
    terms = (
        f"{double_literal(weight)} * ({expr})"
        for weight, expr in zip(model.coefficients.toArray(), log_exprs)
    )
    margin = " + ".join([*terms, double_literal(model.intercept)])
    return wallets.selectExpr(
        "user_wallet", f"1D - 1D / (1D + exp({margin})) AS liquidation_risk"
    )
