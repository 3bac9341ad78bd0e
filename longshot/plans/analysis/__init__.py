"""Jobs that build, validate and compare features, and aggregate upsets."""
