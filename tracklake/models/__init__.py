"""Models trained on playlist history."""
