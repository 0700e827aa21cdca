"""Batch and streaming analytics on police incident extracts, built on Spark.

The package reads the raw incident extracts of a police service (two files with
the same columns, split by report date) and four lookup tables (stations, an MO
code dictionary, census and income by ZIP code), and answers questions about
victims, case clearance, weapons, locations and MO codes as Spark DataFrame
jobs.

Layout:

* ``beatlog.sources``   readers of the raw tables and file sinks
* ``beatlog.functions`` Column builders: date parsing, bands, flags, distances
* ``beatlog.operators`` reusable DataFrame -> DataFrame operators
* ``beatlog.plans``     one function per job, each taking ``(spark, base)``
* ``beatlog.streaming`` Structured Streaming versions of the running counts
"""

__version__ = "0.1.0"
