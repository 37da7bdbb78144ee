"""Market basket analysis of orders."""
