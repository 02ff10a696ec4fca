"""Tables maintained by Structured Streaming. Each accepts any streaming DataFrame with the required columns."""
