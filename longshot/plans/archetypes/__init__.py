"""Jobs that fit, explain, validate and apply underdog models."""
