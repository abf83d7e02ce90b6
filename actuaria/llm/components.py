"""Connected components of a link table."""

from actuaria.functions.components import connected_components

__all__ = ["connected_components"]
