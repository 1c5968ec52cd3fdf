"""Models for categorical responses: regression, weighting, clustering and prediction."""
