"""Preparation of text corpora for language-model training: filters,
deduplication, tokenization, sharding and packing over a documents table."""
