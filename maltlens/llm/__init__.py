"""Prepare a text corpus for language model training: extract, filter, deduplicate, tokenize.

The operators take DataFrames of documents with an integer `doc_id` and a `text` column. Nothing
else in maltlens imports this package or depends on xxhash, tokenizers or sentencepiece.
"""
