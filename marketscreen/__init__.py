"""Market screening on Spark: decode feeds, maintain candle tables, detect spikes, post reports."""
