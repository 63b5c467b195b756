"""Credit-risk analytics on Spark: credit-history feature store, application
preparation, boosted-tree default model, request validation and scoring,
and drift monitoring, as DataFrame jobs."""

__version__ = "0.1.0"
