"""Column expressions for plant IDs, size labels and corridor names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plant IDs in declarations have a four-character prefix, usually 'GSRN'.
_ID_PREFIX_LENGTH = 4


def strip_id_prefix(text: Column) -> Column:
    """Remove the fixed-length prefix from a declared plant ID, regardless of its content."""
    return F.substr(text, F.lit(_ID_PREFIX_LENGTH + 1))


def is_below_limit(label: Column) -> Column:
    """Return whether a size label denotes the class below its limit, such as '< 50 kW'. False for a null label."""
    return F.coalesce(label.contains("<"), F.lit(False))


def reverse_corridor(corridor: Column) -> Column:
    """Convert 'A-B' to 'B-A'. Return null unless the input is two distinct, non-empty zones joined by one hyphen."""
    origin = F.substring_index(corridor, "-", 1)
    destination = F.substring_index(corridor, "-", -1)
    is_well_formed = corridor.rlike(r"\A[^-]+-[^-]+\z") & (origin != destination)
    return F.when(is_well_formed, F.concat_ws("-", destination, origin))


def border_of(corridor: Column) -> Column:
    """Return the border a corridor crosses, with its zones in ascending order, or null if the corridor is malformed."""
    reversed_corridor = reverse_corridor(corridor)
    is_ascending = F.substring_index(corridor, "-", 1) < F.substring_index(
        corridor, "-", -1
    )
    return F.when(is_ascending & reversed_corridor.isNotNull(), corridor).otherwise(
        reversed_corridor
    )
