"""Jobs that profile and normalize the metrics."""
