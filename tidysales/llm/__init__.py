"""Preparing text for language-model training: filtering, deduplication, packing.

Each module holds one operator over DataFrames and a job ``run_<name>(spark, folder)``
that applies it to the tables in ``folder``. ``corpus_pipeline.py`` at the top of the
repository chains five of them.
"""
