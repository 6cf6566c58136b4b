"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, plus ``source``
where documented. They share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- A word is a sequence of characters other than space, tab, LF, VT, FF and CR.
- Texts are processed in full, without truncation.
- Only the documented columns are read, so other columns may have any name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
