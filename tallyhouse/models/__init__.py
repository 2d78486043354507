"""Models that complement the descriptive metrics: risk, propensity, clustering and forecasting."""
