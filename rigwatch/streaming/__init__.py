"""Live monitors on Structured Streaming: the report sink, daily activity, last
known state, the silence monitor and unusual refuels, each kept exact as rows
arrive late or are resubmitted, and exactly once across restarts."""
