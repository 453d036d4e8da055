"""Landed tables, their declared schemas, ingest transforms and table writers."""
