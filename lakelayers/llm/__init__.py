"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators preserve all input rows and columns, do not deduplicate, and return an empty
DataFrame for empty input. An added column overwrites any input column of the same name; no other column names are
reserved. The rest of the library does not depend on this package.
"""
