"""Preparation of text corpora for language-model training, one operator per module."""
