"""churnflow: customer churn analytics on Spark.

Land customer CSV exports, clean and profile them, derive model features, split and
rebalance training rows, train and compare classifiers, score tables through
DataFrame, SQL and column-function interfaces, and report predicted churn by
segment. Every step is a Spark job; rows never leave the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
