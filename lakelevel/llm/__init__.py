"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Each row is a document with an id column (``doc_id``) and
a text column (``text``); both names are configurable. Null text is treated as empty, and texts are
never truncated. Ids may be null or duplicated, and each row still gets its own result. Empty input
produces empty output. Operators that add columns overwrite input columns with the same names and
pass all others through; operators that return a report ignore columns they do not need.
"""
