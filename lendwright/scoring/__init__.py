"""Model storage, scoring and score explanations."""
