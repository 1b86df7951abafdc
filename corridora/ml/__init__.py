"""Feature engineering, the outflow random forest, and other cohort and community models."""
