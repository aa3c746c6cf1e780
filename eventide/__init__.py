"""eventide: event analytics on Spark.

Composable DataFrame operators for event streams and tables: windowed
aggregation and top-N, late-data routing, early window firings, rule-driven
risk alerts, order timeouts, two-stream reconciliation, event-sequence
patterns, text indexing and log extraction, with readers and writers for
files, message topics, databases, key-value stores and search indexes.

Every operator is a function from DataFrame to DataFrame built on Spark SQL
expressions, so Catalyst plans, prunes and pushes down across operator
boundaries.  Streaming forms live in :mod:`eventide.streaming`.
"""

__version__ = "0.1.0"
