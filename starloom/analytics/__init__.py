"""Analytics beyond the standard reports: address history, customer value, sellers, market baskets and backlog."""
