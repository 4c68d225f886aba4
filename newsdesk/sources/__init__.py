"""Readers and writers for JSON Lines feeds, word lists, Parquet tables and the warehouse."""
