"""mediaseam: a Spark-native analytics engine for anime and manga catalogs.

The package turns raw catalog-collector inputs (document stores, recovery
stores, a not-found list, the API response log and stored seasonal listing
pages) into a normalized relational catalog, reconciles collection state,
answers catalog reports and runs the collector's streaming jobs, all as
DataFrame/SQL plans that Catalyst and AQE can optimize.

Layout:
    sources    reading and writing stores, catalogs and JDBC targets
    functions  column expressions (dates, titles, counts, response bodies, numbering)
    operators  DataFrame -> DataFrame building blocks
    plans      the catalog build, the reports and the (spark, path) jobs
    streaming  Structured Streaming jobs over the response log
"""

__version__ = "0.1.0"
