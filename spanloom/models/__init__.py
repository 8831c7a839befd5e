"""Models trained on spans. Each can be fitted, saved and applied to new data."""
