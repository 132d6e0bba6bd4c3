"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, each operator:

- preserves the input rows and columns and appends its output columns;
- overwrites any input column with the same name as an output column, and reserves no other names;
- treats null text as empty and never truncates long text;
- returns the same result for duplicate rows, and empty output for empty input.

Nothing else in the library depends on this package.
"""
