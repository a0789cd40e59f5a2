"""Preparing text corpora for language-model training: sharding, filtering, deduplication, scoring, mixing, packing."""
