"""End-to-end jobs that chain operators and apply their effects in order."""
