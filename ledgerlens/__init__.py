"""ledgerlens: payment-transaction profiling and customer risk scoring on Spark.

The library turns a raw transaction feed into profiling reports, per-customer
behaviour features, an RFM-based proxy risk label, trained and compared
classifiers, and batch or streaming risk scores. Every stage is a Spark
DataFrame transformation or an MLlib estimator, so the same code runs on a
laptop and on a large cluster.

Sub-packages:

* ``sources``   - reading the feed, landing CSV lines, score requests, CSV export
* ``functions`` - column helpers (UTC time parts, NaN handling, statistics)
* ``operators`` - DataFrame -> DataFrame building blocks and ML stages
* ``plans``     - jobs of the form ``job(spark, data_dir)`` that read tables,
                  run operators and write their outputs
* ``streaming`` - Structured Streaming versions of the ingest, feature,
                  fraud-rate and scoring jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
