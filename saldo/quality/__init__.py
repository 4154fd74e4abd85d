"""Data quality checks and repairs for the dimensions, postings and trial balance."""
