"""DataFrame operators of the incident job."""
