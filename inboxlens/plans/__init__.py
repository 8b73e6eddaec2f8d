"""Query plans: reports and ingest, as DataFrame transformations."""
