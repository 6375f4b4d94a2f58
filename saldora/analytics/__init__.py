"""Account and payment analytics beyond regulatory reporting."""
