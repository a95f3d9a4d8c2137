"""Preparing text corpora for language models: language, quality, duplicates, leaks, personal data, tokens, shards."""
