"""Operators that transform DataFrames or fit small models from them."""
