"""Predict which accounts will have no postings in the coming month.

A logistic regression is trained on the previous month, with features as of the day before it starts and labels
for which accounts were inactive during it. No data from the predicted month leaks into the model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.functions.dates import day, in_period
from saldora.marts.dimensions import accounts_on
from saldora.marts.legs import explode_posting_legs
from saldora.model.periods import Period
from saldora.operators.staging import materialize, materialize_with_metrics
from saldora.sources.ledger import Ledger

_LOOKBACK_DAYS = (7, 14, 28)


def predict_dormancy(ledger: Ledger, month: Period) -> DataFrame:
    """Return each account's dormancy ``probability`` and actual outcome, ``went_idle``.

    Covers accounts that are open and have at least one posting as of the day before the month starts.
    """
    activity = materialize(
        explode_posting_legs(
            ledger.postings.filter(F.col("oper_date") <= day(month.last))
        )
        .groupBy("account_rk", "oper_date")
        .agg(F.count("*").alias("legs"))
    )
    previous_month = Period.for_report_date(month.first)
    training_df, metrics = materialize_with_metrics(
        _build_labelled_examples(ledger, activity, previous_month),
        examples=F.count("*"),
        idle=F.count_if("went_idle"),
    )
    scoring_df = _build_labelled_examples(ledger, activity, month)
    if 0 < metrics["idle"] < metrics["examples"]:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5).fit(
            training_df.select(
                array_to_vector("features").alias("features"),
                F.expr("double(went_idle) AS label"),
            )
        )
        # Round for reproducibility: the last digits depend on the order in which partitions are aggregated.
        *weights, intercept = (
            round(float(value), 4) for value in (*model.coefficients, model.intercept)
        )
        # Apply the model as a column expression so that it runs in generated code, without building vectors.
        margin = sum(
            F.col("features")[index] * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (1 + F.exp(-(margin + intercept)))
    else:
        # A classifier needs both classes in the training set, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((metrics["idle"] + 1) / (metrics["examples"] + 2))
    return scoring_df.select(
        "account_rk", "went_idle", probability.alias("probability")
    )


def _build_labelled_examples(
    ledger: Ledger, activity: DataFrame, month: Period
) -> DataFrame:
    """Build ``features`` from activity before the month and the ``went_idle`` label from activity within it."""
    age_days = F.datediff(day(month.eve), "oper_date")
    past_age_days = F.when(age_days >= 0, age_days)
    history = activity.groupBy("account_rk").agg(
        (~F.bool_or(in_period("oper_date", month))).alias("went_idle"),
        F.min(past_age_days).alias("silent_days"),
        F.max(past_age_days).alias("known_days"),
        F.count(past_age_days).alias("active_days"),
        F.sum(F.when(age_days >= 0, F.col("legs"))).alias("legs"),
        *(
            F.count_if(past_age_days < days).alias(f"active_in_{days}")
            for days in _LOOKBACK_DAYS
        ),
    )
    # Expected number of active days since the account's last posting, at its historical activity rate.
    expected_days = "silent_days * active_days / (known_days - silent_days + 7)"
    features = [
        "silent_days",
        "known_days",
        "active_days",
        "legs",
        expected_days,
        *(f"active_in_{d}" for d in _LOOKBACK_DAYS),
    ]
    return (
        history.filter("active_days > 0")
        .join(accounts_on(ledger, [month.eve]), "account_rk", "semi")
        .select(
            "account_rk",
            "went_idle",
            F.array(*(F.log1p(F.expr(expr)) for expr in features)).alias("features"),
        )
    )
