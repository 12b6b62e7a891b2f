"""Models trained on listening history, each with its own held-out evaluation."""
