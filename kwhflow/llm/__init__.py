"""Preparation of text corpora for language-model training, as Spark jobs.

Nothing else in kwhflow imports this subpackage.
"""
