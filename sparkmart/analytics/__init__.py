"""Price, company and feed analytics, implemented as DataFrame transformations."""
