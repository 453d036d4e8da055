"""marketlens: market prices, headlines and annual-report text as Spark jobs.

The library loads landed price bars, headline polls and filing sections without
duplicate keys, scores text sentiment and relates it to price and volume, finds
topics in headlines, forecasts each symbol's next close, and chunks, embeds and
searches filings. Every operator is a function over DataFrames that handles all
symbols, filings or questions at once, with the symbol, filing or question as a
grouping key.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
