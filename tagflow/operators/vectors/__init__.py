"""Biography embeddings, vector search and clustering."""
