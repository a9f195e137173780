"""Machine learning: rating prediction, clustering, income classification and ad click prediction."""
