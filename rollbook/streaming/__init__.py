"""Streaming versions of the jobs. They share their logic and tables with the batch jobs."""
