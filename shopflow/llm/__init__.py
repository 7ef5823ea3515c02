"""Operators that turn a document collection into language-model training data.

Each module holds one operator; ``jobs`` applies them to whole tables. Nothing
outside this subpackage imports it.
"""
