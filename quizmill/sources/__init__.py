"""Readers and writers for input directories, stored tables, JSON files and relational databases."""
