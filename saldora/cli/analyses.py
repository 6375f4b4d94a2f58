"""Registry of the controls and analyses that ``saldora analyse`` can run on a warehouse's detail layer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from saldora.analytics import balances, currencies, flows, sketches, spikes, statements
from saldora.controls import audit, integrity, postings, reconciliation
from saldora.learning import anomalies, segments
from saldora.model.periods import Period
from saldora.reports import checks, ledger_sheets
from saldora.sources.ledger import Ledger

POSTING_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "duplicates": postings.find_duplicates,
    "reversals": postings.match_reversals,
    "spikes": spikes.detect_turnover_spikes,
    "cycles": flows.find_same_day_cycles,
    "linked-groups": flows.find_account_components,
    "flow-rank": flows.compute_account_pagerank,
    "busy-accounts": sketches.estimate_frequent_accounts,
    "segments": segments.segment_accounts,
}

LEDGER_ANALYSES: dict[str, Callable[[Ledger], DataFrame]] = {
    "orphans": integrity.find_orphan_references,
    "version-faults": integrity.find_version_interval_errors,
    "double-entry": reconciliation.check_daily_double_entry,
    "snapshot-breaks": reconciliation.find_snapshot_mismatches,
    "rate-gaps": reconciliation.find_rate_gaps,
    "audit-sample": audit.sample_monetary_units,
    "first-digits": audit.compute_benford_distribution,
    "correspondence": ledger_sheets.monthly_correspondence,
    "unknown-funds": flows.trace_unknown_funds,
    "active-accounts": sketches.estimate_active_accounts,
    "amount-quantiles": sketches.estimate_amount_quantiles,
    "anomalies": anomalies.score_postings,
}

# These analyses roll balances forward from the ledger's opening snapshot.
PERIOD_ANALYSES: dict[str, Callable[[Ledger, Period], DataFrame]] = {
    "daily-trial-balance": ledger_sheets.trial_balance_by_day,
    "largest-balances": ledger_sheets.largest_balances,
    "reclassifications": checks.reclassified_accounts,
    "stranded-balances": reconciliation.find_stranded_balances,
    "statements": statements.build_statements,
    "intraday-overdrafts": statements.find_intraday_overdrafts,
    "average-balances": balances.compute_monthly_balance_stats,
    "overdrafts": balances.find_overdraft_periods,
    "aging": balances.compute_balance_aging,
    "dormant": balances.find_dormant_accounts,
    "currency-positions": currencies.compute_open_positions,
    "revaluation": currencies.compute_month_end_revaluation,
}

ANALYSES = (*POSTING_ANALYSES, *LEDGER_ANALYSES, *PERIOD_ANALYSES)
