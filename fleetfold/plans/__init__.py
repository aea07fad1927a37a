"""Jobs over a folder of fleet tables: each takes (spark, root) and returns a DataFrame."""
