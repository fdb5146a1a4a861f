"""Operators that prepare text corpora for language-model training: deduplication,
decontamination, quality and toxicity scoring, tokenisation and token storage.

Each module holds one operator with a DataFrame-level interface; ``queries`` applies them
to a folder of tables.
"""
