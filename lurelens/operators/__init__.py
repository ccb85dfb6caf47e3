"""DataFrame-to-DataFrame operators: features, profiles, scoring, model, inference, reports."""
