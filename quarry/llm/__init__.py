"""Operators that prepare a text corpus for training language models: deduplication,
decontamination, extraction, personal data, tokens, quality and language."""
