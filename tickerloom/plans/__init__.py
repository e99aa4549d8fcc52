"""Multi-step batch jobs that read sources, apply operators and write tables."""
