"""Attacker analysis: IP address behaviour over time, source networks and address relationships."""
