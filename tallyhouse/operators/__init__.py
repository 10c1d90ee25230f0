"""Generic distributed operators with no registry-specific logic."""
