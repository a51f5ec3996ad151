"""Readers for the service's tables, always with declared schemas."""

from studyflow.sources.tables import (
    read_deliveries,
    read_ledger,
    read_messages,
    read_requests,
    read_table,
    table_path,
)

__all__ = ["read_deliveries", "read_ledger", "read_messages", "read_requests", "read_table", "table_path"]
