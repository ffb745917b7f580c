"""Retail sales analytics on Spark.

The package cleans landed customer, product and transaction feeds into a star
schema, answers revenue, ranking and recency questions over the fact table,
and segments customers by recency, frequency and monetary value.

Layout:

* ``sources``   -- reading the warehouse tables and landed feeds, writing CSV and tables
* ``functions`` -- column expressions: date normalisation, number parsing, email checks
* ``operators`` -- DataFrame to DataFrame building blocks (cleaning, ranking, k-means, ...)
* ``plans``     -- end-to-end jobs, one function per report or load
* ``streaming`` -- the same cleaning and state kept current as files land
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
