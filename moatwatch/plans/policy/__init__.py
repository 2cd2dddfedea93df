"""Firewall configuration analysis: audits, drift detection and impact on attacks."""
