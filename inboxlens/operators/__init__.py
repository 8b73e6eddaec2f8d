"""DataFrame operators: flattening, enrichment, selection and sync joins."""
