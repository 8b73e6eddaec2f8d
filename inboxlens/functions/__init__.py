"""Column builders: addresses, headers and time rendering."""
