"""Training, tuning, evaluation and persistence of rating predictors and recommenders."""
