"""Machine learning models trained on the catalogue."""
