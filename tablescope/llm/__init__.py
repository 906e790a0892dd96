"""Preparing text corpora for training language models: identify languages,
extract page text, score toxicity and quality, remove repeated and leaked
text, and pack token sequences."""
