"""Statistical and machine learning models: exit forecasting, index clustering and anomaly detection."""
