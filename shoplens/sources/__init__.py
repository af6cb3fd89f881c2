"""Reading source tables, parsing raw CSV lines, storing and exporting tables."""
