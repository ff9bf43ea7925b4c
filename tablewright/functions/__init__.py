"""Column-level building blocks: record decoding, JSON rendering, text parsing and call rules."""
