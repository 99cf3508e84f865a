"""Price, sector and signal analytics, implemented as DataFrame transformations."""
