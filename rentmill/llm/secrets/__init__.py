"""Detect and redact passwords, tokens and private keys."""
