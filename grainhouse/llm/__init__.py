"""Operators that turn a documents table into training data for language models.

A documents table has ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* Null text is treated as empty, and a null ``doc_id`` is passed through like any other value.
* Duplicate rows are treated as separate documents, each with its own output row.
* Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
* Texts are processed in full, regardless of length.
* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.

Nothing else in the library imports this package.
"""
