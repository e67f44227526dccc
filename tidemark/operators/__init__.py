"""Generic DataFrame operators for loading, change data, merges and dimensional history.

They take DataFrames and column names and know nothing about any particular schema.
"""
