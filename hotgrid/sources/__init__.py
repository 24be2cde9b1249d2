"""Readers and writers: the Parquet tables, feed text files and result CSV folders."""
