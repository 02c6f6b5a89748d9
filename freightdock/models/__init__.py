"""Models trained on loaded data to help validate and repair new deliveries."""
