"""DataFrame -> DataFrame operators, grouped by the analysis they serve."""
