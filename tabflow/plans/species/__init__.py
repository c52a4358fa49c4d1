"""Penguin species jobs: parse manually entered field sheets, compare and tune classifiers, and score batch requests."""
