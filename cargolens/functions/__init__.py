"""Column-level helpers: rounding, text tidying, binning and date parsing."""
