"""Connected components and saved steps, as the rest of the library has them."""

from streamtally.operators.components import connected_components
from streamtally.sources.workspace import save

__all__ = ["connected_components", "save"]
