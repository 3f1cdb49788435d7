"""Column functions: calendar arithmetic, attendance code policy and rates."""
