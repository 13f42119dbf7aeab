"""Models trained on stored payments and alerts."""
