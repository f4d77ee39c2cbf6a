"""Analyses of the clean table, each implemented as a DataFrame transformation."""
