"""Relational and iterative operators, each a function from DataFrames to DataFrames."""
