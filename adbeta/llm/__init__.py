"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface;
:mod:`adbeta.llm.queries` applies them to the tables of a data folder.
"""
