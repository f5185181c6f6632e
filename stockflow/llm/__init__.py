"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of tables; ``corpus`` declares the table schemas and defines a valid document.
"""
