"""Models trained on the prepared sales history: demand cluster prediction and weekly forecasts."""
