"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator and the job that applies it to a folder of
tables. All of them take plain DataFrames and column names, so they work on any
table with an id and a text column.
"""
