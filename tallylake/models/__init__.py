"""Statistical estimates and machine learning models for trades and accounts."""
