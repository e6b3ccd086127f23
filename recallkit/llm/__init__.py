"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` holds one ready-made
query per operator over the stored corpus tables.
"""
