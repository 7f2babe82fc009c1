"""Preparing text corpora for language-model training.

One module per operator. Each works on DataFrames with a text column, keeps
the text work inside tasks (Arrow batches and numpy) and leaves grouping,
joining and counting to Spark. Nothing else in the package imports this
subpackage.
"""
