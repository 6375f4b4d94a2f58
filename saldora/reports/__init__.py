"""Form 101, the monthly regulatory trial balance, with its validation, CSV import/export and related reports."""
