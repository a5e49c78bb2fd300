"""Machine learning: linear, tree and boosted models, PCA and model search."""
