"""Prepare a text corpus for language-model training: label, filter, deduplicate, count and pack documents.

Every operator takes a DataFrame with `doc_id` and `text` columns; `jobs` applies them to an input directory. Nothing
else in the library depends on this package.
"""
