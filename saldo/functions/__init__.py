"""Scalar business rules for the ledger, each defined once as a Spark SQL expression.

The functions take and return SQL strings, so they can be composed and passed to ``where``, ``selectExpr`` and
``columns.named_columns``. All of them compile to built-in expressions; none uses a Python UDF.
"""
