"""Preparation of text corpora for training language models.

Each module holds one operator: sharding, near-duplicate detection, quality rules, token
rollups, chat formatting, vector search, line deduplication, language-model scoring, source
mixing and byte-pair encoding.  ``queries`` applies them to the tables of a folder.
"""
