"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``ledgerlens.llm.jobs`` applies them to the tables of a folder.
"""
