"""Staging models: schemas, validation rules and type casts."""
