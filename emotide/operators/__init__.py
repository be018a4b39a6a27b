"""DataFrame operators: preparation, inference, summaries, trends and audits."""
