"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, redact, search and mix.

Every operator takes a table of documents with a ``text`` column and, where order or identity matters, a ``doc_id``.
Other columns are passed through, unless an output column with the same name replaces them.
"""
