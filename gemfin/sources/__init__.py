"""Readers and writers: landed tables, CSV extracts, the current ledger, dimensions and rules."""
