"""signalyard: product-intent scoring for a CI/CD platform, built on Spark DataFrames.

The library turns raw product events and CI records into a ranked, explained list of
accounts for a sales team: it stages and cleans the inputs, scores users and
organizations over trailing windows, explains each score with signal reasons,
reviews the list against logged call outcomes, checks data quality, publishes
serving marts and grades assistant run logs against their evidence.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans the
whole chain; nothing data-sized passes through the Spark driver.
"""

__version__ = "0.1.0"
