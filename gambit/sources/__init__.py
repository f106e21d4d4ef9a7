"""Declared schemas, typed table scans and the snapshot store."""
