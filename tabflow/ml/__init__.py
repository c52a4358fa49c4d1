"""Feature engineering, distributed training, model selection, experiment tracking and model versioning."""
