"""Operators that turn raw pages and documents into training data for language models.

Each module implements one operator as DataFrame transformations, and ``jobs`` applies them to the
tables in a directory. Unless its docstring says otherwise, an operator

- returns one row per input row, including duplicate rows and rows with a null id;
- preserves all input columns, except that an output column overwrites any of the same name;
- treats null text as empty, and decodes malformed UTF-8 as replacement characters;
- returns an empty DataFrame with the usual output schema for empty input.
"""
