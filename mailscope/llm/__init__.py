"""Prepare a text corpus for training language models: filter, deduplicate, clean, score and mix it.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
its docstring says otherwise, each operator follows these conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- Functions that report on documents return one row per input row, including duplicate rows and
  rows with a null id. They ignore any columns they do not need, regardless of name.
- Functions that filter or rewrite documents preserve the input columns.
- Empty input produces an empty result with the usual schema.
"""
