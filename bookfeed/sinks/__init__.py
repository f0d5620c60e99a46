"""Idempotent writers. Each can be retried after a failure without losing or duplicating output."""
