"""Models trained on journals and statements, for cases that deterministic rules can't resolve."""
