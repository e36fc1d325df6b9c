"""Readers and writers: Parquet tables, saved downloads, JSON snapshots, HTML, CSV and JDBC."""
