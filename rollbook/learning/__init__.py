"""Column classification and anomaly detection jobs that learn from historical reports."""
