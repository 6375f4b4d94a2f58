"""The run log: start and end events for every job, and the summaries derived from them."""
