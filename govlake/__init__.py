"""Governance lakehouse on PySpark: history, cost, access and health of an analytics platform."""

__version__ = "0.1.0"
