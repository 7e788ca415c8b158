"""Fast similarity search and visualisation of the latent space."""
