"""Statistical models: risks, forecasts, confidence intervals and typologies."""
