"""Preparing text corpora for training language models, one operator per module."""
