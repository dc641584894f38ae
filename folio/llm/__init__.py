"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``queries`` applies every operator
to the corpus tables of a folder. Text work runs in Arrow batches with NumPy over whole byte
buffers, so no Python code runs per character or per word.
"""
