"""Preparing text corpora for language-model training: language identification,
deduplication, decontamination, page extraction, personal data, packing and token files."""
