"""Outputs: text files, per-window file sets, message envelopes, console taps."""
