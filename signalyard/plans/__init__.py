"""End-to-end plans: the scoring build, the weekly refresh, backfills and the brief."""
