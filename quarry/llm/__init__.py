"""Operators of a training-data pipeline for language models.

Token files, packing, chat formatting, piece encoding, quality and toxicity
scores, near-duplicate and repeated-passage removal, and exact vector search.
:mod:`quarry.llm.queries` binds them to the tables of a folder.
"""
