"""Ordinal scales for the category labels published in the serving tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from marketlens.functions.sql import case, literal, lookup


def band_floor(value: str, bounds: Sequence[int]) -> str:
    """Return the largest bound at or below the value, 0 if there is none, or null if the value is null."""
    branches = {
        f"{value} >= {bound}": str(bound) for bound in sorted(bounds, reverse=True)
    }
    return case({**branches, f"{value} IS NOT NULL": "0"})


@dataclass(frozen=True)
class OrdinalScale:
    """Labels in ascending order, where `steps[i]` is the inclusive lower bound of label `i + 1`."""

    labels: tuple[str, ...]
    steps: tuple[int, ...] = ()

    def classify(self, value: str) -> str:
        branches = {
            f"{value} < {bound}": literal(label)
            for bound, label in zip(self.steps, self.labels[:-1], strict=True)
        }
        return case({**branches, f"{value} IS NOT NULL": literal(self.labels[-1])})

    def rank(self, label: str, otherwise: str = "NULL") -> str:
        """Return the label's zero-based position, or `otherwise` for a null or unknown label."""
        return lookup(
            label,
            {name: position for position, name in enumerate(self.labels)},
            otherwise,
        )


# Commune size by population.
SIZE = OrdinalScale(
    ("Village", "Bourg", "Petite ville", "Ville moyenne", "Grande ville"),
    (2_000, 5_000, 20_000, 100_000),
)
# Affordability by years of median income needed for a typical home.
AFFORDABILITY = OrdinalScale(
    ("Très abordable", "Abordable", "Tendu", "Très tendu"), (7, 12, 18)
)
# Amenity level by how many of the five key amenities are present.
EQUIPMENT = OrdinalScale(
    ("Sous-équipée", "Équipée", "Bien équipée", "Très équipée"), (1, 3, 5)
)
# Rail service level, from no station to a major hub.
RAIL = OrdinalScale(("Non desservie", "Desservie", "Bien desservie", "Hub majeur"))
