"""Operators: DataFrame-to-DataFrame steps of the offer pipeline."""
