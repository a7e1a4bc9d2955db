"""Operators for preparing text corpora for language models.

Each module holds one operator with its own docstring on method, parameters
and edge cases; ``queries`` applies them to the stored tables. All take and
return DataFrames. Input columns other than those an operator names are
ignored, so extra columns may have any name.
"""
