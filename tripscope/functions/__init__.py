"""Column-level building blocks: predicates, time parsing and calendar features."""
