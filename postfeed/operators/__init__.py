"""Shared skew-resistant DataFrame operators. None sends all rows of a hot key to a single task."""
