"""Training-data operators: cleaning, deduplicating, scoring and packing text corpora.

Every operator takes a DataFrame and returns one; ``jobs`` applies each to
its whole table in a folder of Parquet tables.
"""
