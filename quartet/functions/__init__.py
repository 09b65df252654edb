"""Column expressions (scalar functions) used across the jobs."""

from quartet.functions import expressions

__all__ = ["expressions"]
