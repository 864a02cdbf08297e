"""Models for imputing missing data and detecting anomalies."""
