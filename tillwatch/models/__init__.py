"""Machine learning and statistical models: fraud scoring, anomaly detection, card segmentation and volume forecasts."""
