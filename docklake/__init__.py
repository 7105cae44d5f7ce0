"""A bike-share data lake on Apache Spark: landing, cleaning, streaming and analytics."""
