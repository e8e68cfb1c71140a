"""basketcast: next-day purchase prediction from a shop's behaviour log, on Spark.

The package turns a raw log of clicks, favourites, cart adds and purchases into
point-in-time features for users, items, user-item pairs and user-category pairs,
selects and labels purchase candidates, trains a boosted-tree ensemble on
rebalanced bags and ranks, evaluates and exports the most likely purchases.

Layout:
  sources/    readers, validators and writers for the tables the jobs exchange
  functions/  column expressions shared by the jobs (parsing, rounded ratios)
  operators/  DataFrame-to-DataFrame building blocks (rollups, features, labels)
  ml/         MLlib ensembles: bags, training, scoring, persistence
  plans/      whole jobs taking (spark, data_dir) and returning a DataFrame
  streaming/  Structured Streaming versions of the ingest and refresh jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
