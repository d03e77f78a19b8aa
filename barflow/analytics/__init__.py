"""Dashboard analytics over price bars: summaries, market-wide metrics, signals and risk."""
