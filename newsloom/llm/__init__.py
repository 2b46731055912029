"""Operators that turn a table of documents into training data for language models.

Each operator takes and returns a DataFrame; :mod:`newsloom.llm.jobs` applies them to a data directory. Unless
documented otherwise, operators preserve all input rows and columns, including duplicate rows and null ids, and
added columns overwrite input columns of the same name. Invalid UTF-8 bytes are read as U+FFFD.

Nothing else in the library imports this package.
"""
