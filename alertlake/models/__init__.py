"""Training tables and splits, MLlib forests with calibration, the isolation forest, model registry."""
