"""factlens: turn sports feeds, market prices, title catalogues, news and
search-interest series into ranked, readable facts with Spark DataFrames.

Modules:

* ``sources``   -- explicit table schemas, loaders and the landing (ingest) jobs.
* ``functions`` -- small Column helpers shared by the operators.
* ``operators`` -- DataFrame -> DataFrame building blocks (stats, ranks, pairs,
  signals, news, trends, plays, packages).
* ``plans``     -- whole jobs with the signature ``job(spark, data_dir)`` that
  read the raw tables and return (and, where the job stores its result, write)
  one DataFrame.
* ``streaming`` -- Structured Streaming versions of the play index and the
  news article sentiment counters.
"""

__version__ = "0.1.0"
