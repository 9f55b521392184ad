"""Retail star-schema warehouse and sales analytics on Spark.

The package turns operational sales extracts (products, bundles, clients,
invoices and invoice lines) into a star schema and answers questions over
it with the DataFrame API:

* ``sources``    - declared schemas, source readers, de-duplication, CSV.
* ``functions``  - column expressions (date keys, age bands, money, draws).
* ``operators``  - merges, surrogate keys, constraint checks, sales facts,
                   analytics, basket mining, sketches and models.
* ``plans``      - warehouse jobs: create, daily load, backfill, repair,
                   sample-data generation.
* ``streaming``  - Structured Streaming jobs over the arrival feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
