"""Models trained on the snapshots. Predictive models are evaluated on an out-of-time holdout."""
