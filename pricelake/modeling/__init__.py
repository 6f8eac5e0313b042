"""Features, splits, tree models, tuning and the year-ahead forecast."""
