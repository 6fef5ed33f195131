"""Job plans: how the operators are wired over a data folder."""
