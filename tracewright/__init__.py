"""Analytics for compute-cluster traces, written as Spark jobs."""

__version__ = "0.1.0"
