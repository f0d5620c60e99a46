"""Convert bank, card and wallet statements into double-entry journals with Apache Spark."""

__version__ = "0.1.0"
