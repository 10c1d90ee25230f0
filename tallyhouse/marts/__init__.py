"""Data marts for downloads, releases, owners and dependencies, implemented as DataFrame transformations."""
