"""Marketplace interaction analytics on PySpark: window metrics, graphs, reports and models."""

__version__ = "0.1.0"
