"""Operators that prepare text corpora for language-model training.

Each module takes a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and returns a DataFrame; nothing is collected to the driver except
bounded samples for fitting classifiers and bounded histograms.
"""
