"""Operators that turn raw text into training data for language models. See README.md in this directory.

All operators follow the same conventions:

- Null text is treated as an empty string.
- Every input row is evaluated and gets a result, including rows with a null or duplicate ID.
- Operators that add columns preserve the input columns, but overwrite any with the same name as an output column.
- Empty input produces an empty result.
"""
