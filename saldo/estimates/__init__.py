"""Approximate statistics from mergeable sketches, whose size does not grow with the number of postings."""
