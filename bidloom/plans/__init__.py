"""Batch jobs that compose operators into pipelines, reading from and writing to a store."""
