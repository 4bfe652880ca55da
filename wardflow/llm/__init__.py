"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: quality scoring, packing, line
and document de-duplication, personal-data spans, fingerprints, mixing, vector
de-duplication, page text, toxicity scores, phrases, sharding and conversation
trees. `queries` applies them to whole tables.
"""
