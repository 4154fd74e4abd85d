"""Multi-job pipelines: month-end close and the end-to-end run from source files to the report."""
