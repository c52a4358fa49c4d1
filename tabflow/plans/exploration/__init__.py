"""Exploratory analysis of the training tables, plus standalone sampling and encoding steps."""
