"""DataFrame-to-DataFrame operators: models, checks, reports and learners."""
