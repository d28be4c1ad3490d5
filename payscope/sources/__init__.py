"""Stored inputs: typed scans, CSV feeds, loaders, checks and publishing."""

from payscope.sources.tables import PaymentTables, read_table

__all__ = ["PaymentTables", "read_table"]
