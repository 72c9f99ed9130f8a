"""Operators over DataFrames: splits, profiles, metrics, linear models and factorization."""
