"""Readers and writers for tables, CSV deliveries and the shared working directory."""
