"""Reports and chart series computed from the trade tables."""
