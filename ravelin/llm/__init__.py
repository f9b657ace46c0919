"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables.  Nothing outside this package imports it.
"""
