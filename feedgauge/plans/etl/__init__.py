"""Load, validate and audit the warehouse tables."""
