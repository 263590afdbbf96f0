"""Models trained on warehouse data: views, trending, topics and segments."""
