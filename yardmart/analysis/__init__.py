"""Summaries of games, teams and players, built on the core tables and marts."""
