"""Readers and writers: raw snapshots, clean CSV / JSON files, exports and stored tables."""
