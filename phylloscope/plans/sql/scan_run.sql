-- Predictions of all runs.
SELECT * FROM predictions
