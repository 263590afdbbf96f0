"""Preprocessing of text corpora and their embeddings for language model training.

Documents have `doc_id` and `text` columns; vectors have `vec_id` and `embedding` columns. Nothing
else in the library depends on this package.
"""
