"""Operators for preparing large text corpora: extraction, language, duplicates, contamination,
tokenization, archives, sharding, search and quality.

Every operator takes DataFrames and returns DataFrames. Columns that an operator adds replace
input columns of the same name; all other input columns pass through untouched.
"""
