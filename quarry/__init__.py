"""quarry: DataFrame jobs for location enrichment, profiling, text features and models on Spark.

The package is organised by what each module does:

- ``quarry.sources``   readers and writers (text tables, CSV dialects, zip archives, file trees, sinks)
- ``quarry.functions`` column expressions (geohash, coordinate parsing, text cleaning, dates, hashing)
- ``quarry.operators`` DataFrame -> DataFrame building blocks (dedup, profiles, statistics, splits,
  encoders, text vectors, models, metrics, clustering)
- ``quarry.plans``     the jobs a data team runs, one function per result table
- ``quarry.streaming`` incremental versions of the daily aggregates
"""

__version__ = "0.1.0"
