"""Feed descriptions, feed tables and CSV deliveries."""
