"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (an id column and a text column)
and returns a DataFrame. Common rules: a null text counts as an empty one; a
row without an id is returned but never compared with other rows; columns
other than the ones an operator names are ignored, so their names never clash.
"""
