"""Staging, rolling features and trade signals."""
