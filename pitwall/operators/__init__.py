"""DataFrame operators: history windows, ratings, profiles, quality and models."""
