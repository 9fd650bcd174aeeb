"""riskloom: card-transaction fraud analytics on Spark.

The library reads labelled transaction history, transaction messages and the
stored predictions table; builds the model features once for training and
serving; trains and evaluates a boosted-tree classifier with Spark ML; scores
message streams with Structured Streaming; and answers the monitoring queries
that the fraud dashboard shows.  Every job is a DataFrame plan, so Catalyst
pushes filters into the Parquet scans and the work spreads over the cluster.
"""

__version__ = "0.1.0"
