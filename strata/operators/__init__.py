"""DataFrame-to-DataFrame operators: summaries, quality checks, history,
profiles, estimates, geography, graphs and the type classifier."""
