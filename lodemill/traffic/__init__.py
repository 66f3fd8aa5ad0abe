"""Network traffic analysis: connection clustering, classification and anomaly detection."""
