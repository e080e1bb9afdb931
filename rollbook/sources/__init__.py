"""Readers for the input tables, for folders of CSV files and for published years."""
