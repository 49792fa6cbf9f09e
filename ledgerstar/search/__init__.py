"""Denormalized, typed documents for search and dashboards, upserted by key."""
