"""Reusable DataFrame operators: dedupe, roll-ups, lags, factors, regression and text diffs."""
