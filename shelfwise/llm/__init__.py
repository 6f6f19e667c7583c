"""Operators that prepare text, chat and embedding corpora for model training."""
