"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator: a function over DataFrames or columns with
its own parameters.  ``feewise.llm.jobs`` applies them to the tables of a
folder.  Nothing outside this subpackage depends on it.
"""
