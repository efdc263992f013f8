"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every row is a document, so duplicate rows and rows with a null id are retained and processed like any other;
- empty input produces an empty result with the usual schema;
- other columns pass through regardless of name, except that an output column replaces one with the same name.
"""
