"""A flight and hotel booking warehouse built on PySpark."""

__version__ = "0.1.0"
