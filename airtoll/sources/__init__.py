"""Readers that load tables, text files and ZIP archives into typed DataFrames."""
