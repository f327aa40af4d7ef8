"""Models trained on the report history."""
