"""Purchase-history features and reorder recommendations on Spark.

The package turns grocery orders and order lines into user, product and
user-product features, rates every bought product on a 1-5 scale from how
often its buyers come back for it, fits a biased rating model (bias terms
plus optional ALS factors), ranks each user's own products, publishes the
top three as versioned snapshots and an insert-if-absent table, and answers
lookups in bulk or as a stream.

Layout:

* ``sources``   - declared-schema readers and writers for tables and snapshots
* ``functions`` - column expressions (ratings, names, keys, clipping, folds)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - whole jobs and named queries taking ``(spark, root)``
* ``streaming`` - Structured Streaming jobs over request logs, lines and
  feature-store arrivals
"""

__version__ = "0.1.0"
