"""Latent semantic analysis of the term weights, and reports on the resulting latent space."""
