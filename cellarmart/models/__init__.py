"""Models trained on the catalogue and its ratings."""
