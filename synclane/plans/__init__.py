"""Jobs over a dataset folder of item tables; each takes (spark, base_dir) and returns a DataFrame."""
