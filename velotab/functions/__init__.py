"""Column expressions shared by the operators: parsing, labels, ratios and formatting."""
