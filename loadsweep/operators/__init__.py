"""DataFrame transformations that compute results from logs and metrics."""
