"""Structured Streaming jobs: feed frames to the trade topic, and the trade
topic to the bar table. Each job is a set of ordinary streaming queries with
their own checkpoints; restarting on the same checkpoints resumes them."""
