"""posmart: point-of-sale analytics on Spark.

Sales and stock-update messages arrive from a message broker (or a folder of
files standing in for one).  The package decodes them, lands them in a
day-partitioned raw table, rebuilds daily sales marts, and answers store,
product, customer and inventory reports, in batch and in Structured
Streaming.  Everything is expressed with the DataFrame API so Catalyst can
prune, push down and plan the work.
"""

__all__ = ["config", "schemas"]
