"""Preparation of text corpora for language-model training.

Operators over tables of documents and embedding vectors: toxicity and quality
scores, near-duplicate groups, fingerprints, exact vector search, token
encoding and storage, token counts, source mixing, sequence packing and
sharding.  :mod:`citypulse.llm.queries` applies each one to the tables of a
data folder.
"""
