"""Sales models and reports as lazy DataFrame plans. This package does not write tables."""
