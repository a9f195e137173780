"""Ratings, rankings and recommendations."""
