"""Street-parking analytics on Apache Spark: from raw sensor feeds to searches, reports and models."""

__version__ = "0.1.0"
