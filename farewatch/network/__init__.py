"""Graph algorithms on the airport network, using iterative joins materialized between passes."""
