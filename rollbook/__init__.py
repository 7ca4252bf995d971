"""Rollbook: Spark pipelines that turn school data deliveries into trusted reporting tables."""
