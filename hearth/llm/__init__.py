"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over DataFrames with its own parameters;
``queries`` applies them to a folder of tables.
"""
