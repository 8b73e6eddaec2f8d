"""Readers and writers: landed records, the stored table, CSV exports."""
