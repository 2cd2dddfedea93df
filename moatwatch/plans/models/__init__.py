"""Models trained on event data. Predictive models are evaluated on a holdout week."""
