"""Mailbox metadata analytics on Spark: ingest, address enrichment and reports."""
