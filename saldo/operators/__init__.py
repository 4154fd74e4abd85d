"""Reusable DataFrame operators for the ledger jobs."""
