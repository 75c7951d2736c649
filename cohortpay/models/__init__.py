"""The salary regressor, the six classifiers and the registry for looking them up by name."""
