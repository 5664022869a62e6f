"""Quarter-hour metrics, anomaly detection with rolling bands, and alert follow-up."""
