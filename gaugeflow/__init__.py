"""Spark pipelines that turn raw river-level and flood feeds into a star schema and analytics."""

__version__ = "0.1.0"
