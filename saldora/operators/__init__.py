"""Generic DataFrame operators used by the ledger jobs. They contain no banking-specific logic."""
