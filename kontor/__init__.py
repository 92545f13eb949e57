"""kontor: order, invoice and inventory analytics on Spark.

Read models (roll-ups, documents, searches, statements) and batch change-set
jobs (order pricing, invoice creation with stock moves, cascade deletes) over
the tables of a trading back office, expressed with the DataFrame API so that
Catalyst plans them and the work spreads over a cluster.
"""

__version__ = "0.1.0"
