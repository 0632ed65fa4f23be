"""DataFrame operators: cleaning, audits, profiles, features, models and monitoring."""
