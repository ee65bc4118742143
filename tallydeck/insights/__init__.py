"""Dashboard drill-down reports: service health, audience, client behaviour, crawler load and feed freshness."""
