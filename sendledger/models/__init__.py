"""Statistical models of sends, campaigns and subscriptions. Each is trained and applied on Spark."""
