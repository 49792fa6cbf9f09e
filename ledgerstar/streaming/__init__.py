"""Structured Streaming flows and utilities for running them."""
