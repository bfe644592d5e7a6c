"""DataFrame-to-DataFrame operators: cleaning, guardrails, time series, checks, scoring."""
