"""Forecast each ledger account's daily debit turnover in roubles.

The model is multiplicative: the ledger account's baseline level on working days or weekends, times a bank-wide
day-of-week factor, times a day-of-month factor that captures paydays. All three are medians, because turnover
is long-tailed and the median minimises absolute error.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.dates import date_array_lit, is_weekend, in_period
from saldora.functions.money import sum_columns
from saldora.marts.dimensions import accounts_on
from saldora.marts.turnover import daily_turnover
from saldora.model.periods import Period
from saldora.operators.keyed import union_by_name
from saldora.operators.staging import materialize
from saldora.sources.ledger import Ledger


@dataclass(frozen=True)
class SeasonalModel:
    levels: DataFrame
    weekday_factors: DataFrame
    monthday_factors: DataFrame

    @classmethod
    def fit(cls, series: DataFrame) -> SeasonalModel:
        """Fit on a daily series of ``ledger_account``, ``on_date`` and ``actual`` with no missing dates."""
        features_df = _with_calendar_features(series)
        levels = features_df.groupBy("ledger_account", "weekend").agg(
            F.median("actual").alias("level")
        )
        # Estimate bank-wide daily activity from the ledger accounts that are in regular use.
        daily_activity = (
            features_df.join(levels.filter("level > 0"), ["ledger_account", "weekend"])
            .groupBy("on_date", "weekday", "monthday")
            .agg(
                F.percentile_approx(F.expr("greatest(actual / level, 0)"), 0.5).alias(
                    "activity"
                )
            )
            .withColumn(
                "weekday_factor",
                F.median("activity").over(Window.partitionBy("weekday")),
            )
        )
        residual = F.try_divide("activity", "weekday_factor")
        return cls(
            levels,
            daily_activity.select("weekday", "weekday_factor").distinct(),
            daily_activity.groupBy("monthday").agg(
                F.median(residual).alias("monthday_factor")
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``forecast`` column based on each row's ``ledger_account`` and ``on_date``."""
        return (
            _with_calendar_features(df)
            .join(self.levels, ["ledger_account", "weekend"], "left")
            .join(self.weekday_factors, "weekday", "left")
            .join(self.monthday_factors, "monthday", "left")
            .selectExpr(
                *df.columns,
                "greatest(level, 0) * coalesce(weekday_factor, 1) * coalesce(monthday_factor, 1) AS forecast",
            )
        )


def build_debit_series(ledger: Ledger, period: Period, as_of_date: date) -> DataFrame:
    """Return zero-filled daily ``actual`` debit turnover per ledger account, for accounts open on ``as_of_date``."""
    accounts = accounts_on(ledger, [as_of_date]).select("account_rk", "ledger_account")
    date_spine = (
        accounts.select("ledger_account")
        .distinct()
        .withColumn("on_date", F.explode(date_array_lit(period)))
    )
    turnover = daily_turnover(ledger, period).join(accounts, "account_rk")
    return (
        union_by_name([date_spine, turnover])
        .groupBy("ledger_account", "on_date")
        .agg(*sum_columns(actual="debet_amount_rub"))
    )


def forecast_turnover(
    ledger: Ledger, training_period: Period, horizon: Period
) -> DataFrame:
    """Fit on ``training_period`` only and return forecasts alongside actuals for the later ``horizon``."""
    series = materialize(
        build_debit_series(
            ledger, Period(training_period.first, horizon.last), training_period.last
        )
    )
    model = SeasonalModel.fit(series.filter(in_period("on_date", training_period)))
    return model.predict(series.filter(in_period("on_date", horizon)))


def _with_calendar_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "weekend": is_weekend("on_date"),
            "weekday": F.weekday("on_date"),
            "monthday": F.dayofmonth("on_date"),
        }
    )
