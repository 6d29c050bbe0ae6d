"""Sources and sinks: the transaction feed, landing CSV lines, score requests and CSV files."""

from ledgerlens.sources.tables import (
    FEED_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    read_feed,
    read_table,
)

__all__ = ["FEED_COLUMNS", "TRANSACTION_COLUMNS", "TRANSACTION_SCHEMA", "read_feed", "read_table"]
