"""Learning: feature assembly, the three classifier families, holdout evaluation and model files."""
