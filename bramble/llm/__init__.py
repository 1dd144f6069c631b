"""Operators that prepare text for training language models: near-duplicate and repeated-passage
removal, quality and toxicity scoring, benchmark decontamination, page text extraction, address
filtering, exact vector search, mixing of sources and sharding.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of tables.
"""
