"""Zone classifiers, their training pipeline, and human mobility models."""
