"""Preparation of text corpora for training language models.

Every module holds one operator that takes and returns DataFrames;
``queries`` applies each of them to the tables of a corpus folder.
"""
