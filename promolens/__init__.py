"""Offer attribution, lift measurement and offer recommendation on Apache Spark."""

__version__ = "0.1.0"
