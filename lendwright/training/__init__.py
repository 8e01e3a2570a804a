"""Model training: data splits, preprocessing, fitting, hyperparameter tuning and backtesting."""
