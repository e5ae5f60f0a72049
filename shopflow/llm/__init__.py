"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (`doc_id`, `text`, and
where named `lang`); `queries` holds the jobs that apply them to a folder of
tables.  Operators read the columns they name and ignore all others.
"""
