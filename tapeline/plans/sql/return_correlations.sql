SELECT * FROM pair_correlations
