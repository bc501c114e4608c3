"""Payment pricing, risk scoring, expected outcomes, policy simulation and the fraud model."""
