"""Structured Streaming: decode topic messages, derive features, score, quarantine."""
