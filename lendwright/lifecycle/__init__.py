"""End-to-end pipelines: from extracts to monitored scores, and alert-triggered retraining."""
