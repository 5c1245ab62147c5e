"""Runnable jobs: each function takes ``(spark, base_dir)``, reads the tables below
``base_dir`` with their declared schemas and returns the job's result DataFrame."""
