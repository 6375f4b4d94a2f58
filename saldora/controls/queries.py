"""Entry points for running controls against a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldora.controls import audit, completeness, integrity, postings, reconciliation
from saldora.marts.views import StoredMarts
from saldora.model.defaults import MONTH, QUARTER
from saldora.model.periods import Period
from saldora.sources.ledger import Ledger
from saldora.sources.warehouse import Warehouse


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each detail table and the total across all six."""
    return completeness.count_table_rows(Ledger.from_parquet(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings, balances and accounts that reference missing dimension records."""
    return integrity.find_orphan_references(Ledger.from_parquet(spark, data_dir))


def version_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and inverted validity intervals in the four versioned dimensions."""
    return integrity.find_version_interval_errors(Ledger.from_parquet(spark, data_dir))


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance snapshots that do not equal the previous snapshot plus the postings in between."""
    return reconciliation.find_snapshot_mismatches(Ledger.from_parquet(spark, data_dir))


def stranded_balances(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Find balances dropped from the mart because the account closes, has a validity gap or is never open."""
    return reconciliation.find_stranded_balances(
        Ledger.from_parquet(spark, data_dir), period
    )


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that debits equal credits for each day."""
    return reconciliation.check_daily_double_entry(Ledger.from_parquet(spark, data_dir))


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a missing exchange rate defaulted to 1, with the resulting turnover misstatement."""
    return reconciliation.find_rate_gaps(Ledger.from_parquet(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings. The postings table has no primary key, so turnover includes every duplicate."""
    return postings.find_duplicates(Ledger.from_parquet(spark, data_dir).postings)


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with their reversals."""
    return postings.match_reversals(Ledger.from_parquet(spark, data_dir).postings)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 draws from the postings, weighted by rouble value."""
    return audit.sample_monetary_units(Ledger.from_parquet(spark, data_dir))


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first-digit distribution of each ledger account's debits with Benford's law."""
    return audit.compute_benford_distribution(Ledger.from_parquet(spark, data_dir))
