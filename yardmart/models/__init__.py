"""Ratings and ML models. These iterate or train, so calling them triggers Spark jobs."""
