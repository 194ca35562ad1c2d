"""Storage for results and intermediate data, with recovery from interrupted writes."""
