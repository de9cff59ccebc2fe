"""Generic DataFrame -> DataFrame analyses."""
