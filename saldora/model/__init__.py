"""Data model: table definitions and reporting periods."""
