"""Training, persistence, scoring and evaluation of models built on window features."""
