"""Feature encoding, the random forest points model, model evaluation and the additive effects model."""
