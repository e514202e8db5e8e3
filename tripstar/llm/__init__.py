"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames:
token files, sequence packing, URL verdicts, line deduplication, sharding,
near-duplicate groups, sampled segmentation, document sketches, quality rules
and web archives. ``queries`` applies each to a whole table. Nothing else in
the library imports this package.
"""
