"""Models: latent factors, baselines, cold-start inference, and PCA and clustering of the latent space."""
