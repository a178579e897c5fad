"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that annotate or filter documents
preserve all other columns regardless of name, except that an output column replaces an input column of the same name.
"""
