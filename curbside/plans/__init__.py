"""Query plans: parameterised DataFrame -> DataFrame functions."""
