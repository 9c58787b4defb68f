"""Readers and writers."""

from ledgerlens.sources.tables import read_table

__all__ = ["read_table"]
