"""End-to-end jobs: each takes (spark, base folder of source tables) and returns a DataFrame."""
