"""Incremental maintenance of the transaction table with Structured Streaming."""
