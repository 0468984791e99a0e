"""DataFrame-to-DataFrame operators of the reporting job."""
