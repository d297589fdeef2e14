"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. A document is a row with an integer ``doc_id`` and a ``text``. Null text is
treated as empty, rows with a null id are dropped, and other columns are ignored, regardless of name, unless an
operator documents them. Empty input produces an empty result with the usual schema. Texts are processed whole, so task
memory scales with the longest text. Each operator documents how it handles ties and duplicate ids.

Nothing else in the library imports this package.
"""
