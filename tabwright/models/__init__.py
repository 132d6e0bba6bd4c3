"""Training, storing, scoring and inspecting binary classifiers."""
