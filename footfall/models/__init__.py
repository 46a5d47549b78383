"""Models trained on click events and metric samples."""
