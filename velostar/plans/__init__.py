"""Pure DataFrame plans: staging (silver) and mart (gold) models and reports."""
