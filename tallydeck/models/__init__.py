"""Capacity planning and anomaly detection models trained on log data and crawler runs."""
