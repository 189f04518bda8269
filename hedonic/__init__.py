"""hedonic: regression on large listing tables, expressed as Spark jobs.

The package cleans raw dwelling listings, prepares design matrices, fits
linear, tree, neighbour and kernel regressors, evaluates and tunes them by
cross-validation, and explains their predictions (coefficients, importances,
exact tree Shapley values).  Every step takes and returns Spark DataFrames;
only model-sized statistics ever reach the driver.

Layout:
    sources/    readers and writers (Parquet tables, CSV files, raw CSV lines)
    functions/  reusable column expressions (text keys, hashing, metrics, dates)
    operators/  the building blocks (cleaning, splits, features, models, explanation)
    plans/      end-to-end jobs over the listing tables, one function per job
    streaming/  incremental versions of the ingest, scoring and merge jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
