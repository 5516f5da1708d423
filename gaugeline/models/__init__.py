"""Spark ML models trained on telemetry, with separate functions for training and scoring."""
