"""Job plans: the named queries over an input folder and the scheduled job."""
