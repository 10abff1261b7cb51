"""Inputs: stored tables, text files, message envelopes, counting sequences."""
