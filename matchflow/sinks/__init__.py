"""Output sinks. Output is written once and then published; nothing is overwritten in place."""
