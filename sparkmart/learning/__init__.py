"""Machine learning models trained on stock prices and company profiles."""
