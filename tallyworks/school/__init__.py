"""Analytics for a school whose students, called peers, review each other."""
