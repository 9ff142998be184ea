"""Models trained on trip history with Spark ML: trip forecast, fare estimate, repeat propensity."""
