"""Models trained on purchase data, as alternatives to the fixed loyalty rules."""
