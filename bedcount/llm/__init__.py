"""Preparing text corpora for language-model training: cleaning, scoring, deduplicating, mixing and packing."""
