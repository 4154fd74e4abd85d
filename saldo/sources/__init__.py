"""Data sources and sinks: warehouse tables, source files and the audit log."""
