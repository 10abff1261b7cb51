"""Streams: running queries, exact replays of watermark rules, labelled panes, keyed state."""
