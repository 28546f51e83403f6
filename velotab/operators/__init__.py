"""DataFrame -> DataFrame operators over raw records, trips and aggregates."""
