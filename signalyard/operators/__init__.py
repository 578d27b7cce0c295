"""DataFrame operators: cleaning, scoring, activation, metrics, reports, checks and grading."""
