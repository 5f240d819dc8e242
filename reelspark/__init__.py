"""Engagement prediction on movie ratings, written as Spark jobs.

The package reads rating, movie and user tables, labels a rating of 4 or more
as engagement, encodes movie and user attributes as features, makes
reproducible train/test and cross-validation splits, trains and compares
logistic-regression and random-forest classifiers with ``pyspark.ml``, keeps
an append-only table of training runs and model versions, and scores JSON
requests in batch or as a Structured Streaming query.

Modules:

* ``reelspark.sources``    table readers, the dataset-archive ingest, publishing
* ``reelspark.functions``  column expressions (genres, dates, request typing, metrics)
* ``reelspark.operators``  DataFrame-to-DataFrame steps (joins, features, splits, runs)
* ``reelspark.plans``      whole jobs: training, model store, scoring, fold files
* ``reelspark.streaming``  streaming scoring with model refresh
"""

__version__ = "0.1.0"
