"""Column expressions shared by the analyses (all JVM-side built-ins)."""

from crashlens.functions.predicates import any_in, is_known, mentions

__all__ = ["any_in", "is_known", "mentions"]
