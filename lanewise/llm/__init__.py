"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to the tables ``documents``, ``pages`` and
``benchmark`` of a data folder.
"""
