"""Reusable DataFrame operators: lookups, latest-per-key, as-of running max, TTL dedup,
percentiles, merges, stages, fan-out rules, gates and optional filters."""
