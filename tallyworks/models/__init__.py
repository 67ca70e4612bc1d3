"""Fitted models: late-payment classifiers, the isolation forest and the weekly boosting model."""
