"""revmine: review analytics and market-basket mining as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   -- readers and writers: the review tables, raw JSON review lines,
  raw check-in CSV lines, stopword lines, pair CSV folders and JSON reports.
* ``functions`` -- column expressions: tokenising, date shapes, category pieces,
  JSON line validation.
* ``operators`` -- reusable DataFrame operators: keyed counts and top-k,
  de-duplication and upserts, baskets, frequent-itemset mining, partition profiles.
* ``plans``     -- the named jobs, each a function ``(spark, data_dir, **params)``
  returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
