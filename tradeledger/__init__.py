"""Multi-account cryptocurrency trade ledgers, computed with Spark.

``sources`` reads and writes tables, ``functions`` provides scalar expressions, ``operators`` and
``models`` transform DataFrames, and ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.2.0"
