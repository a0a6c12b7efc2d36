"""Column expressions for timestamps, numbers, time series and text rendering."""
