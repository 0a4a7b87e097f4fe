"""Published datasets and analytics.

Each dataset has a DataFrame-level function (DataFrames in, DataFrame out)
and a job of the form ``name(spark, root)`` that reads the feed tables under
``root`` and returns the dataset.
"""
