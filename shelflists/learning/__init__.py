"""Models for demand forecasting, recommendations, audience classification and theme clustering."""
