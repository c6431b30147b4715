"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of an input folder.  All of them treat a null text as an
empty one, read only the columns that they name, and return a defined (often
empty) result for empty tables.
"""
