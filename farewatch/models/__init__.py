"""Models trained on the price table. Predictive models hold out the latest days for testing."""
