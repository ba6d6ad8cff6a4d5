"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own DataFrame interface;
``podium.llm.queries`` applies them to a folder of input tables.
"""
