"""Clean, count and analyze reported incidents with Apache Spark."""

from blotter.spec import CleaningSpec

__all__ = ["CleaningSpec"]
