"""Operators that transform DataFrames or fit parameters from them."""
