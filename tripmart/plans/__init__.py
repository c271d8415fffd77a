"""The star schema: dimensions, facts, their history and the standard reports."""
