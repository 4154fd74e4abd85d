"""Accounting reports built from the postings and the daily marts."""
