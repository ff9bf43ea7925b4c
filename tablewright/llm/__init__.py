"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``jobs`` has one
runnable job per operator over a folder of input tables.
"""
