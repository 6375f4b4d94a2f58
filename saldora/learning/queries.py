"""Entry points that run the models on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldora.learning.anomalies import score_postings
from saldora.learning.dormancy import predict_dormancy
from saldora.learning.forecast import forecast_turnover
from saldora.learning.segments import segment_accounts
from saldora.model.defaults import FORECAST_PERIOD, LEARNING_PERIOD
from saldora.model.periods import Period
from saldora.sources.ledger import Ledger


def turnover_forecast(
    spark: SparkSession,
    data_dir: str,
    training_period: Period = LEARNING_PERIOD,
    horizon: Period = FORECAST_PERIOD,
) -> DataFrame:
    """Return next month's forecast and actual daily debit turnover in roubles per ledger account."""
    return forecast_turnover(
        Ledger.from_parquet(spark, data_dir), training_period, horizon
    )


def dormancy_prediction(
    spark: SparkSession, data_dir: str, month: Period = FORECAST_PERIOD
) -> DataFrame:
    """Return the probability that each open account has no postings next month, with the actual outcome."""
    return predict_dormancy(Ledger.from_parquet(spark, data_dir), month)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's usage profile and its assignment to one of six segments."""
    return segment_accounts(Ledger.from_parquet(spark, data_dir).postings)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each posting by how unusual its amount, counterparty and timing are for its accounts."""
    return score_postings(Ledger.from_parquet(spark, data_dir))
