"""Reading the input tables and raw uploads."""
