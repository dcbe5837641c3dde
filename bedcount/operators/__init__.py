"""DataFrame-to-DataFrame transformations: models, checks, reports and analyses."""
