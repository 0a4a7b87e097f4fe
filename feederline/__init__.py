"""feederline: electric distribution data on Apache Spark.

Loads utility feed deliveries, conforms them to shared circuit and project
schemas, applies data-quality rules, keeps the latest version of every key
and publishes hosting-capacity and distributed-energy-resource (DER) tables.

Layers:

* ``functions``  - column expressions (parsing, cleaning, categorizing).
* ``sources``    - feed descriptions, feed tables and CSV deliveries.
* ``operators``  - reusable DataFrame operators (dedup, quality, upsert).
* ``plans``      - the published datasets and analytics, as DataFrame jobs.
* ``streaming``  - incremental ingestion, streaming upserts and refreshes.
"""

__version__ = "0.1.0"
