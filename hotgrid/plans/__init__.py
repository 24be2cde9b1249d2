"""Composed queries taking ``(spark, tables_dir)``, the scoring plan, file-to-file
jobs and the DuckDB SQL that states what the queries return."""
