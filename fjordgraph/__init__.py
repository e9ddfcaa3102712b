"""Spark-native queries that span an asset graph and its time series.

The package maps station and measurand tables to typed triples, matches graph
patterns as DataFrame joins, attaches measurement series where they already
live, and flattens landed forecast documents into measurement tables.
"""

__version__ = "0.1.0"
