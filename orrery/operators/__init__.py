"""DataFrame -> DataFrame operators: concept sets, cohorts, features, preprocessing,
models and census indicators."""
