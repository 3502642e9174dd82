"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents: toxicity scoring,
near-duplicate grouping, benchmark decontamination, removal of repeated lines
and passages, quality rules, language-model scoring, tool-call formatting,
secret scanning and sequence packing.  ``queries`` applies each of them to
stored tables.
"""
