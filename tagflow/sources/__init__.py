"""Reading input tables, parsing raw data, and storing results."""
