"""Prepare text corpora for language-model training: clean, deduplicate, mix, encode and pack."""
