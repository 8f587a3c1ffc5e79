"""DataFrame transformations for the campaign analysis."""
