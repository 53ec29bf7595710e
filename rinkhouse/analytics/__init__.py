"""Game, team and player analytics computed from the curated tables."""
