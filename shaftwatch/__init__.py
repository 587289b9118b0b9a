"""Spark-native analytics for underground sensor monitoring.

Readings, alerts, thresholds, fault orders and field actions are processed as
DataFrame-to-DataFrame functions that run on any Spark cluster.  Sub-packages:

* ``sources``   - table readers, the raw device feed parser and sinks
* ``functions`` - reusable column expressions (tiers, conditions, texts, rounding)
* ``operators`` - reusable relational building blocks (latest-per-key, as-of
                  values, sequence index, exponential smoothing, cooldown, runs)
* ``plans``     - the jobs and reports themselves, one function per query
* ``streaming`` - Structured Streaming forms of the continuous jobs
"""

__all__ = ["session"]
