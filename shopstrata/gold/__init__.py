"""Gold layer: business reports built on current-state records."""
