"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface over DataFrames and
the ``run_<name>(spark, folder)`` job that applies it to ``documents``. The
work is done per Arrow batch inside Spark tasks or with Column expressions;
what reaches the driver is bounded by a vocabulary, a context length or a number
of partitions, never by the number of documents.
"""
