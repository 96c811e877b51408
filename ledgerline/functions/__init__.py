"""Column expressions: fiscal calendar, money arithmetic and SQL function registration."""
