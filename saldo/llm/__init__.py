"""Text preprocessing for language models: filtering, deduplication, mixing, tokenisation, archiving and search.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, and some also read ``lang`` or ``source``.
Extra columns are allowed, but any that share a name with an output column are overwritten. Empty input produces
empty output. Each operator documents how it handles nulls, empty texts, ties and duplicate rows.
"""
