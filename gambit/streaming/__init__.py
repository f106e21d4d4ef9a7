"""Structured Streaming intake: sign-ups and reports judged as they arrive."""
