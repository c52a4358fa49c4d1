"""Reports on tracked runs, their holdout predictions and the model registry."""
