"""partlake: partitioned warehouse tables on Spark.

Define Parquet, ORC and delimited-text tables partitioned by one to three
keys, load landing files into their partitions by append or overwrite,
inspect the catalog, run partition-pruned reports, maintain partitions
(dynamic inserts, statistics, bucketing, compaction, de-duplication) and
query cluster job logs and application reports as tables.

Everything is expressed with the DataFrame API and Spark SQL so that
Catalyst plans the scans (partition pruning, column pruning, filter
pushdown) and the shuffles.  Table data never passes through the Spark
driver; only catalog metadata does.
"""

__version__ = "0.1.0"
