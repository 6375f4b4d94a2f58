"""Compute anomaly scores for postings, relative to their two accounts, to prioritize journal review.

Each account has a payer profile and a payee profile. A posting is compared with the leave-one-out profile of
each side, and its score is the logarithm of how much rarer it is than a typical posting. Accounts with little
history are smoothed toward a bank-wide prior.

Postings are shuffled twice, by payer and by payee, and profiles are window aggregates over each account's rows.
Only hot accounts, which are too large for one task, have their profiles aggregated separately and joined back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.marts.dimensions import LegProfile, account_change_intervals
from saldora.marts.legs import CREDIT, DEBIT
from saldora.marts.rates import last_known_daily_rates, with_rate
from saldora.model.tables import POSTINGS
from saldora.operators.sizing import bounded_task_size
from saldora.operators.skew import (
    HotKeys,
    replicate_for_salts,
    add_salt,
    join_on,
    lookup_join,
    materialize_lookup,
    partition_count_for,
    sort_partition_count,
    with_salt_bucket_count,
)
from saldora.operators.staging import materialize, observe
from saldora.operators.versions import interval_contains
from saldora.sources.ledger import Ledger

# Weight of the bank-wide prior, as an equivalent number of the account's own postings.
_PRIOR_WEIGHT = 5
# Variance floor for log amounts, so that a fixed payment can vary by about 10% without being flagged.
_MIN_VARIANCE = 0.01
# Size of a posting in plain-row equivalents: a task buffers it, with its profile columns, in several sorts and windows.
_ROW_WIDTH = 8
_ACCOUNT_PAIR_KEYS = ["debet_account_rk", "credit_account_rk"]
_SIDES = (DEBIT, CREDIT)
_SCORE_COMPONENTS = ("amount", "counterparty", "timing")


def score_postings(ledger: Ledger) -> DataFrame:
    """Return every posting with ``amount_score``, ``counterparty_score``, ``timing_score`` and their sum, ``score``.

    Scores are non-negative. ``main_reason`` names the component with the highest score.
    """
    postings = ledger.postings.selectExpr(*POSTINGS.columns, "1L AS pair_postings")
    spark = postings.sparkSession
    row_count = postings.count()
    num_partitions = max(
        partition_count_for(spark, row_count),
        sort_partition_count(spark, row_count * _ROW_WIDTH),
    )
    legs = LegProfile.of(postings, [f"{side}_" for side in _SIDES])

    by_payer, observation = observe(
        _with_features(
            _with_payer_rate(
                _repartition_by_salted_account(
                    postings, DEBIT, legs.hot, num_partitions
                ),
                ledger,
                legs,
            )
        ),
        mean=F.expr("coalesce(avg(size), 0)"),
        variance=F.expr("coalesce(var_pop(size), 0)"),
        late_share=F.expr("(count_if(late) + 1) / (count(*) + 2)"),
    )
    staged_columns = [
        *POSTINGS.columns,
        "rate",
        "pair_postings",
        *_profile_columns(DEBIT),
    ]
    with bounded_task_size(spark, row_count):
        staged = materialize(_with_profile(by_payer, DEBIT).select(staged_columns))
    profiled = _with_profile(
        _with_features(
            _repartition_by_salted_account(staged, CREDIT, legs.hot, num_partitions)
        ),
        CREDIT,
    )
    if legs.hot.size:
        profiled = _with_hot_account_profiles(
            profiled.drop("_slice"), _with_features(staged), legs.hot
        )

    payer_scores, payee_scores = (
        _anomaly_scores(side, observation.get) for side in _SIDES
    )
    means = (
        ((payer_scores[name] + payee_scores[name]) / 2).alias(f"{name}_score")
        for name in _SCORE_COMPONENTS
    )
    scores = {name: F.col(f"{name}_score") for name in _SCORE_COMPONENTS}
    max_score = F.greatest(*scores.values())
    reasons = (
        F.when((score == max_score) & (score > 0), name)
        for name, score in scores.items()
    )
    return profiled.select(*POSTINGS.columns, *means).withColumns(
        {"score": sum(scores.values()), "main_reason": F.coalesce(*reasons)}
    )


def _repartition_by_salted_account(
    postings: DataFrame, side: str, hot_keys: HotKeys, num_partitions: int
) -> DataFrame:
    """Repartition postings by one side's account and the salt column, ``_slice``.

    ``pair_postings`` is raised to the account pair's count in the salt bucket, which is its total count unless
    the account is hot.
    """
    account_key = f"{side}_account_rk"
    salted = add_salt(postings, [account_key], hot_keys).repartition(
        num_partitions, account_key, "_slice"
    )
    counterparty_key = next(name for name in _ACCOUNT_PAIR_KEYS if name != account_key)
    bucket_pair_count = F.count("*").over(
        Window.partitionBy(account_key, "_slice", counterparty_key)
    )
    return salted.withColumn(
        "pair_postings", F.greatest("pair_postings", bucket_pair_count)
    )


def _with_payer_rate(
    by_payer: DataFrame, ledger: Ledger, legs: LegProfile
) -> DataFrame:
    """Add the last known ``rate`` of the payer's currency, joining accounts on the existing salted partitioning.

    The marts default to a rate of 1 on days without a quote, which would make every foreign-currency weekend
    payment look anomalous.
    """
    account_key = f"{DEBIT}_account_rk"
    currencies = account_change_intervals(
        ledger, ["currency_rk"], legs.days
    ).withColumnRenamed("account_rk", account_key)
    currencies = replicate_for_salts(currencies, [account_key], legs.hot)
    with_currency = join_on(
        by_payer,
        currencies,
        [account_key, "_slice"],
        "left",
        interval_contains("oper_date"),
    )
    return with_rate(
        with_currency, last_known_daily_rates(ledger, legs.days), "oper_date"
    )


def _with_features(postings: DataFrame) -> DataFrame:
    """Add the features ``size`` (log of the rouble amount), ``weekday`` and ``late``. Requires ``rate``."""
    return postings.selectExpr(
        "*",
        "log1p(abs(double(debet_amount) * double(rate))) AS size",
        "weekday(oper_date) AS weekday",
        "date(loaded_at) > oper_date AS late",
    )


def _profile_aggregates() -> dict[str, Column]:
    """Return the aggregates that make up a profile, except for the counterparty count, ``partners``."""
    return {
        "postings": F.count("*"),
        "sizes": F.count("size"),
        "size_sum": F.sum("size"),
        "size_squares": F.expr("sum(size * size)"),
        "late_postings": F.count_if("late"),
        **{
            f"on_weekday_{weekday}": F.count_if(F.col("weekday") == weekday)
            for weekday in range(7)
        },
    }


def _profile_columns(side: str) -> dict[str, Column]:
    """Return one side's profile columns to keep on a posting. Only its own weekday's count is needed."""
    names = ("partners", "postings", "sizes", "size_sum", "size_squares")
    return {f"{side}_{name}": F.col(name) for name in names} | {
        f"{side}_late_postings": F.when(F.col("late"), F.col("late_postings")),
        f"{side}_on_weekday": F.get(
            F.array(*(f"on_weekday_{weekday}" for weekday in range(7))),
            F.col("weekday"),
        ),
    }


def _with_profile(salted: DataFrame, side: str) -> DataFrame:
    """Add profile statistics for each posting's salt bucket, which covers the whole account unless it is hot."""
    window = Window.partitionBy(f"{side}_account_rk", "_slice")
    # 1 / pair_postings sums to 1 for each account pair, so the total is the number of distinct counterparties.
    counterparty_count = F.round(F.sum(1 / F.col("pair_postings")).over(window)).cast(
        "bigint"
    )
    profile = {"partners": counterparty_count} | {
        name: agg.over(window) for name, agg in _profile_aggregates().items()
    }
    return (
        salted.withColumns(profile).withColumns(_profile_columns(side)).drop(*profile)
    )


def _with_hot_account_profiles(
    profiled: DataFrame, postings: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace per-bucket statistics with full totals for hot accounts and for pairs of hot accounts."""
    flagged = postings
    for side, account_key in zip(_SIDES, _ACCOUNT_PAIR_KEYS):
        flagged = with_salt_bucket_count(flagged, [account_key], hot_keys).selectExpr(
            *flagged.columns, f"_slices > 1 AS {side}_busy"
        )
    aggregates = _profile_aggregates()
    pair_stats = materialize(
        flagged.filter(f"{DEBIT}_busy OR {CREDIT}_busy")
        .groupBy(*_ACCOUNT_PAIR_KEYS, *(f"{side}_busy" for side in _SIDES))
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )

    def apply_totals(
        df: DataFrame,
        totals: DataFrame,
        keys: list[str],
        overrides: Mapping[str, Column],
    ) -> DataFrame:
        totals, can_broadcast = materialize_lookup(totals, width=2)
        joined = lookup_join(
            df, totals, keys, small=can_broadcast, count_keys_in=postings
        )
        updates = {
            name: F.when(F.isnotnull("postings"), new).otherwise(F.col(name))
            for name, new in overrides.items()
        }
        return joined.withColumns(updates).select(df.columns)

    # Only pairs of two hot accounts need correcting; any other pair was fully counted on its non-hot side.
    hot_pairs = pair_stats.filter(f"{DEBIT}_busy AND {CREDIT}_busy").select(
        *_ACCOUNT_PAIR_KEYS, "postings"
    )
    profiled = apply_totals(
        profiled, hot_pairs, _ACCOUNT_PAIR_KEYS, {"pair_postings": F.col("postings")}
    )
    for side, account_key in zip(_SIDES, _ACCOUNT_PAIR_KEYS):
        sums = (F.sum(name).alias(name) for name in aggregates)
        profiles = (
            pair_stats.filter(f"{side}_busy")
            .groupBy(account_key)
            .agg(F.count("*").alias("partners"), *sums)
        )
        profiled = apply_totals(
            profiled, profiles, [account_key], _profile_columns(side)
        )
    return profiled


def _anomaly_scores(side: str, prior: Mapping[str, float]) -> dict[str, Column]:
    """Return the component scores of a posting against one side's profile."""

    def get_stat(name: str) -> Column:
        return F.col(f"{side}_{name}")

    log_amount = F.col("size")
    n_other_postings = get_stat("postings") - 1
    n_other_amounts = get_stat("sizes") - 1
    mean = F.coalesce(
        F.try_divide(get_stat("size_sum") - log_amount, n_other_amounts),
        F.lit(prior["mean"]),
    )
    squared_deviations = (
        get_stat("size_squares")
        - log_amount * log_amount
        - n_other_amounts * mean * mean
    )
    variance = (squared_deviations + _PRIOR_WEIGHT * prior["variance"]) / (
        n_other_amounts + _PRIOR_WEIGHT
    ) + _MIN_VARIANCE

    # Shares are compared with a uniform distribution, so having many counterparties does not itself raise the score.
    counterparty_share = (F.col("pair_postings") - 0.5) / (
        n_other_postings + get_stat("partners") / 2
    )
    weekday_share = (get_stat("on_weekday") - 1 + _PRIOR_WEIGHT / 7) / (
        n_other_postings + _PRIOR_WEIGHT
    )
    late_share = (
        get_stat("late_postings") - 1 + _PRIOR_WEIGHT * prior["late_share"]
    ) / (n_other_postings + _PRIOR_WEIGHT)

    def clip_at_zero(value: Column) -> Column:
        return F.greatest(value, F.lit(0.0))

    return {
        "amount": clip_at_zero((log_amount - mean) ** 2 / (2 * variance)),
        "counterparty": clip_at_zero(-F.ln(counterparty_share * get_stat("partners"))),
        "timing": clip_at_zero(-F.ln(weekday_share * 7))
        + clip_at_zero(F.when(F.col("late"), -F.ln(late_share))),
    }
