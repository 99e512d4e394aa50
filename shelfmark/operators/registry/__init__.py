"""Metadata registry: normalise manually written calls into rows and apply them to the registry tables in call order."""
