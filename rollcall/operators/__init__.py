"""operators of the rollcall package."""
