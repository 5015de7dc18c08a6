"""Marketplace listing analytics on Spark: from messy exports to a ranked sourcing queue."""

__version__ = "0.1.0"
