"""Preparation of text collections for language-model training.

One module per operator; each takes a DataFrame with an id and a text column
and returns a DataFrame.  ``queries`` applies them to the tables of a folder.
"""
