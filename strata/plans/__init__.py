"""Jobs: operators bound to concrete tables. Each job takes (spark, folder) and returns a DataFrame."""
