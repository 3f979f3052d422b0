"""DataFrame operators of the yearly dining report, all keyed by ``account_id``."""
