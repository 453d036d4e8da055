"""Column expressions: text cleaning, calendar fields, ids, sentiment and embeddings."""
