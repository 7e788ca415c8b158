SELECT * FROM fallback_predictions
