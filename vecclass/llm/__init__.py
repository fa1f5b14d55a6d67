"""Preparing text corpora for language-model training.

Operators take DataFrames of documents and return DataFrames:

* ``quality``, ``toxicity``, ``language`` - classifiers trained on labelled rows.
* ``simhash``, ``repeats``, ``signatures`` - near copies, repeated passages, set fingerprints.
* ``mixing`` - document rates that bring domains to target token shares.
* ``packing``, ``token_files`` - fixed-length training sequences and bit-packed token ids.
* ``vector_search`` - approximate nearest neighbours of embedding vectors.
* ``jobs`` - each operator applied to the bundled tables, ``(spark, tables_folder) -> DataFrame``.
"""
