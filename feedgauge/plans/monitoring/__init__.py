"""15-minute metrics, the alert rule and alert tuning tools."""
