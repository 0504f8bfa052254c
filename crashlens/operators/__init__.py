"""Reusable, table-agnostic DataFrame operators.

Every operator is lazy: it returns a DataFrame plan and starts no Spark job.
"""
