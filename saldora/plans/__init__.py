"""Multi-job workflows: backfills, restatements and the month-end close."""
