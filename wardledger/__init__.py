"""Patient and billing extracts, reports and data quality checks on Apache Spark.

Every job is a function that takes ``(spark, source)`` and returns a DataFrame. ``wardledger.jobs``
discovers all jobs, and ``python -m wardledger`` runs them from the command line.
"""

__version__ = "0.1.0"
