"""DataFrame operators: features, scoring, thresholds, training, encoders, history."""
