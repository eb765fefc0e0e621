"""Readers and writers for input tables, CSV files, snapshots, stored tables and databases."""
