"""Warehouse monitoring: job runs from the audit log and late-arriving postings."""
