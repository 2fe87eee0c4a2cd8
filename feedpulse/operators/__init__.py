"""Lazy DataFrame operators: metrics, audience, retention, ETL, experiments, anomalies."""
