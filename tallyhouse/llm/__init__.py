"""Preparing text corpora for language models: cleaning, deduplicating, mixing, tokenising, scoring."""
