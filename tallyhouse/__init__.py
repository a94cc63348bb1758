"""Brokerage analytics, transaction reconciliation and client totals on Spark."""

__version__ = "0.1.0"
