"""DataFrame-in, DataFrame-out operators: sampling, features, metrics, models."""
