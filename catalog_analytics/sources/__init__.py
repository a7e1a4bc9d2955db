"""Readers and writers: raw tables, CSV exports, workbooks and snapshots."""
