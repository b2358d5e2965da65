"""Jobs of the education platform, each a function of (spark, data folder) returning a DataFrame."""
