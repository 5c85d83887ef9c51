"""DataFrame-to-DataFrame operators. They take no paths; I/O is handled in ``sources``."""
