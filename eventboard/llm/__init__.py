"""Operators for preparing large text corpora, one module each.

Modules take and return DataFrames; ``queries`` applies each of them to the
tables of a data folder.
"""
