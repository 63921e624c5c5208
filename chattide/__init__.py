"""Chat ingestion and analytics for a live-streaming platform, built on Apache Spark."""

__version__ = "0.2.0"
