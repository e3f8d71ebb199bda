"""Batch and streaming analytics for the transaction, rate and block feeds of a coin payment network."""

__version__ = "0.1.0"
