"""DataFrame transformations for payment screening, designed to be chained with ``transform``."""
