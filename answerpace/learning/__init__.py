"""Statistical models of answer speed and acceptance."""
