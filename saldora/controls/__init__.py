"""Accounting and data-quality controls over the detail layer and the marts."""
