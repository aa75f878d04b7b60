"""Demand-based room pricing on Spark.

The package turns raw room, booking, building and price extracts into typed tables, groups
comparable room-nights into clusters, measures each cluster's booking and confirmation rates,
labels demand and suggests prices. Listings, currency views, audits, exports and streaming
loaders are all DataFrame transforms built from Spark's own functions.

Layout:

* ``sources``   - reading raw extracts (Parquet or CSV) and writing tables, CSV and JSON.
* ``functions`` - column expressions: strict typing, rate rounding, demand ladders, text.
* ``operators`` - DataFrame -> DataFrame transforms (typing, demand, listing, currency, audits).
* ``plans``     - end-to-end jobs and the report entry points that take ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming jobs over landing booking files.
"""

__version__ = "0.1.0"
