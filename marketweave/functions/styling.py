"""Labels, colours and sizes for rendering the graph in a front end."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketweave.functions.columns import lookup
from marketweave.model import LIKE, OFFER, PRODUCT, PURCHASE, SELLER, USER, VOUT

# The display palette: colours and sizes per vertex type and relationship, and their fallbacks.
VERTEX_COLORS = {USER: "#4A90D9", SELLER: "#E67E22", PRODUCT: "#27AE60"}
VERTEX_SIZES = {USER: 14, SELLER: 26, PRODUCT: 20}
EDGE_COLORS = {LIKE: "#3498DB", VOUT: "#F39C12", PURCHASE: "#E74C3C", OFFER: "#9B59B6"}
OTHER_VERTEX_COLOR = "#888888"
OTHER_VERTEX_SIZE = 14
OTHER_EDGE_COLOR = "#AAAAAA"
LABEL_LENGTH = 18


def short_label(length: int = LABEL_LENGTH) -> Column:
    """Return the vertex label, or its id if the label is null, truncated to ``length``."""
    return F.substring(F.coalesce("label", "id"), 1, length)


def vertex_title() -> Column:
    """Build the vertex tooltip from its type and id."""
    return F.concat_ws(" — ", "type", "id")


def vertex_color() -> Column:
    """Look up the vertex colour by type."""
    return lookup(F.col("type"), VERTEX_COLORS, OTHER_VERTEX_COLOR)


def vertex_size() -> Column:
    """Look up the vertex display size by type."""
    return lookup(F.col("type"), VERTEX_SIZES, OTHER_VERTEX_SIZE)


def edge_color() -> Column:
    """Look up the edge colour by relationship."""
    return lookup(F.col("relationship"), EDGE_COLORS, OTHER_EDGE_COLOR)
