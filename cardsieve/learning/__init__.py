"""Training, validating and applying the fraud classifier with MLlib."""
