"""Test helpers and pure-Python reference models for verifying the Spark jobs."""
