"""DataFrame transformations for analysing outreach experiments."""
