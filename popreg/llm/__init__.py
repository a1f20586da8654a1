"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
:mod:`popreg.llm.queries` applies them to the tables ``documents``,
``benchmark`` and ``pages`` of a data folder.
"""
