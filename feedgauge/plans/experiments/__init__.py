"""A/A and A/B analyses of click-through rate."""
