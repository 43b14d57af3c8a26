"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame functions with their own
parameters; :mod:`clickscope.llm.queries` applies them to a folder of tables.
Nothing else in the library imports this package.
"""
