"""The named jobs. Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame."""
