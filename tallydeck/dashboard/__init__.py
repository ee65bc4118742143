"""DataFrame transformations for the operations dashboard's metrics and time series."""
