"""Shared test utilities: synthetic data, brute-force reference jobs and assertion helpers."""
