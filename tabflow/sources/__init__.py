"""Readers and writers for input datasets, workspace tables, CSV files and relational databases."""
