"""Column expressions shared by the operators: rounding, text parsing, calendar, zones, bands, status."""
