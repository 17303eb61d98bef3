"""crease: cricket league analytics on Apache Spark.

Loading and cleaning of raw match records, ball-by-ball figures, team and
player records, per-season leaderboards, streaming feed jobs and a few
learned models, all expressed as Spark DataFrame plans.

Layout:
    functions/  column expressions (date reading, franchise names, scoring rules)
    sources/    readers for the raw tables and files (CSV bytes, JSON documents)
    operators/  DataFrame -> DataFrame transformations
    plans/      jobs over a data folder: read tables, run operators, write results
    streaming/  Structured Streaming jobs over the delivery and file feeds
"""

__version__ = "0.1.0"
