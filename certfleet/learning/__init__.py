"""Machine learning models trained on the attempt log."""
