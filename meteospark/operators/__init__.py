"""DataFrame-to-DataFrame operators: validation, summaries, quality checks and climate rollups."""
