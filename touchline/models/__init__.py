"""Train/test splitting, training, scoring and evaluation for the finish and rank models."""
