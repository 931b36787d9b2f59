"""Preparing text for language-model training: cleaning, de-duplication, mixing, sharding and encoding.

Each module holds one operator on a table of documents; ``queries`` applies
them, with production settings, to the tables of a folder.
"""
