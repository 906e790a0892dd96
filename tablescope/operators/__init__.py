"""DataFrame-to-DataFrame operators: profiling (summaries, missing values,
types, patterns, quality, duplicates, correlation, multivariate, outliers,
distributions, segments, sketches) and training (features, models,
evaluation)."""
