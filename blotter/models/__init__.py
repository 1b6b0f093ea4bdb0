"""Models of incident data. All are trained on counts aggregated by category, never on individual incidents."""
