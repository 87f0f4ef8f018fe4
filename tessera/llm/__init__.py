"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame; :mod:`tessera.llm.queries` applies them to the
tables of a folder with production settings.
"""
