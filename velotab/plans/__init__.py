"""Whole jobs and the queries over the stored tables of a data folder."""
