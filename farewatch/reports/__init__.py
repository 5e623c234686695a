"""Reports on the collected fares. Their grains are defined in ``operators.fares``."""
