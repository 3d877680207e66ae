"""Readers and writers for CSV exports, warehouse tables and intermediate results."""
