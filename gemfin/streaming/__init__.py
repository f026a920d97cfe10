"""Structured Streaming jobs that keep the current ledger and group totals up to date."""
