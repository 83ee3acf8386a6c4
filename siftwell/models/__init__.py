"""Model training, selection, evaluation and persistence."""
