"""Readers for the raw ledger export, the feed and the small model/lookup tables."""

from tillroll.sources.tables import (
    SOURCE_COLUMNS, INVOICE_LINES_SCHEMA, INVOICE_FEED_SCHEMA, read_table,
    read_invoice_lines, read_invoice_feed, read_invoice_csv, require_columns,
)
