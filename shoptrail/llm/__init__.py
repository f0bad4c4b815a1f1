"""Preparing text corpora for language-model training.

Every module holds one operator that takes DataFrames, keeps its work on the executors and
returns a DataFrame, plus a ``*_job(spark, path)`` function that applies it to the tables in a
folder:

- ``toxicity`` and ``text_quality`` score documents with models fitted on labelled ones;
- ``simhash`` groups near-copies, ``licenses`` finds licence notices;
- ``mixing`` orders sources by target weights, ``packing`` fills training sequences;
- ``token_counts`` counts subword pieces, ``html_text`` extracts the main text of web pages;
- ``graph_search`` finds approximate and ``top_products`` exact nearest vectors.
"""
