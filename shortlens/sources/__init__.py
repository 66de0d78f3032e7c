"""Readers and writers: stored tables, landed JSON pages, CSV and snapshots."""
