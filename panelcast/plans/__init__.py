"""Jobs over the input tables: each query function takes ``(spark, folder)`` and returns a DataFrame."""
