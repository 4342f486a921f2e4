"""Models fitted to historical candle data."""
