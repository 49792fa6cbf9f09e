"""A PySpark data warehouse for bank balances, with a streaming transaction feed."""

__version__ = "0.1.0"
