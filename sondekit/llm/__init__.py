"""Preparation of text for language-model training, as Spark jobs over a folder of document tables.

Each module holds one operator on DataFrames and a ``run_*`` job that applies it
to a whole table.  Python workers import these modules, so ship the package to
the executors (``--py-files`` or an installed package).
"""
