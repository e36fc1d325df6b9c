"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring
says otherwise:

- it returns one row per input row, so duplicate rows and null ids are preserved and empty input yields
  an empty result;
- null text is treated as an empty string, and text is never truncated;
- other columns pass through unread. An input column with the same name as an output column is overwritten.
"""
