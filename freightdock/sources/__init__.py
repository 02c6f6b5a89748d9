"""Readers and writers: report files, Parquet tables, the warehouse folder and JDBC."""
