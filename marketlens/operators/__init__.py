"""DataFrame operators: prices, sentiment, filings, chunking, retrieval, topics and forecasts."""
