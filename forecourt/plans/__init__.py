"""Batch jobs that ingest, clean and link raw data and merge it into the warehouse."""
