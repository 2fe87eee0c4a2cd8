"""feedpulse: product analytics for a news-feed and messenger app on Spark.

The package turns two event logs (``feed_actions`` and ``message_actions``) into
daily reports, audience and retention tables, a daily activity cube, A/B and A/A
test results and 15-minute anomaly alerts. Every operator is a lazy
``DataFrame -> DataFrame`` function, so user-level data stays distributed and
only result rows ever reach the Spark driver.

Layout:

* ``sources``   -- reading the event tables under declared schemas, the cube sink
* ``functions`` -- column helpers (UTC dates, slots, rounding, hashing) and statistics
* ``operators`` -- metrics, audience, retention, ETL, experiments, anomaly detection
* ``streaming`` -- Structured Streaming versions of the 15-minute metrics and alerts
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
