"""Analytics on browsing, cart and order behavior."""
