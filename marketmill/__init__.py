"""Stock rankings, startup funding extraction and delimited-file exchange on Apache Spark."""

__version__ = "0.1.0"
