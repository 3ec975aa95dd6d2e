"""Scans and sinks: lake tables, CSV landing, the ingest control table, serving."""
