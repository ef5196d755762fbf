"""Operators that prepare text, web pages, chats and vectors for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies each one to a
whole table.  Nothing else in the package imports this subpackage.
"""
