"""Jobs over a folder of raw exports: each function takes ``(spark, root)`` and returns a DataFrame."""
