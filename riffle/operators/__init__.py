"""DataFrame-to-DataFrame operators: cleaning, parsing, KPIs and quality checks."""
