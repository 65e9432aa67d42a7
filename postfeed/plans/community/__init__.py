"""Community analytics: posting activity and replies between authors."""
