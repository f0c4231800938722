"""Jobs and metrics: plans built from the operators over raw or clean tables."""
