"""velotab: Spark-native analytics for bike-share rental deliveries.

The library ingests monthly CSV deliveries (UTF-8 and legacy CP949), validates
them, cleans trip records into typed rows and computes usage by month, hour,
season and station, duration and distance distributions, peaks and comparisons
between any two years. Every function builds a lazy Spark plan; whole jobs in
``velotab.plans`` add the writes and checks around them.
"""

__all__ = ["schema"]
