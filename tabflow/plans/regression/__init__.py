"""Regression jobs on numeric samples: linear model serving and random forest tuning."""
