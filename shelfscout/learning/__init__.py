"""Machine learning models trained on listings: segments, churn, demand, categories, prices and text embeddings."""
