"""wellspring: turn messy record feeds into clean, auditable analytics tables on Spark.

Sub-packages:

* ``functions``  - column expressions: hashed keys, lenient casts, text rules.
* ``sources``    - reading feeds and manifests, landing, layer writes, CSV export, history.
* ``operators``  - schema-independent DataFrame operators (dedupe, star schema,
  imputation, reports, sketches, graph components, change tracking, learned fills).
* ``plans``      - the oil and gas well production pipeline assembled from the operators.
* ``streaming``  - Structured Streaming versions of ingestion and monitoring.
* ``jobs``       - one callable per published table, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
