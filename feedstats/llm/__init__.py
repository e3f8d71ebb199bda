"""Operators that turn crawled pages and documents into training data for language models.

Unless documented otherwise, an operator takes a DataFrame and returns one row per input row: the input columns,
followed by its output columns. An input column with the same name as an output column is overwritten. No other column
names are reserved. Null text is treated as empty, and an empty input produces an empty result.

The rest of the library does not depend on this package.
"""
