"""Runnable jobs: each takes ``(spark, data_dir)``, reads the input tables there and returns a DataFrame."""
