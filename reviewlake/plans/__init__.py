"""The jobs' plans: pure DataFrame-in, DataFrame-out functions."""
