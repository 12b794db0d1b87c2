"""End-of-day market analytics on Apache Spark.

``functions`` holds column expressions, ``sources`` readers and writers,
``operators`` reusable DataFrame steps, ``plans`` the jobs, and ``streaming``
the Structured Streaming ingestion.
"""
