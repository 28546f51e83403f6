"""Reading and writing deliveries, landed tables, saved results and SQL tables."""
