"""DataFrame-to-DataFrame steps: typing, validity rules, keys, dimensions, fact."""
