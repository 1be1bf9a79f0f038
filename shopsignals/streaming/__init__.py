"""Structured Streaming forms of the hit jobs: daily counts, cart abandonment, hesitation."""
