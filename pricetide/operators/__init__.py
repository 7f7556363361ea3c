"""Reports and cleaning steps over the price tables, one module per subject."""
