"""Year and department filters that limit the data a run processes."""

import hashlib
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substring

from marketlens.sources.schemas import Cube


@dataclass(frozen=True)
class Scope:
    """The year and departments to process. Omitting either disables that filter.

    A null year or department matches every scope, since no scoped run would refresh those rows otherwise.
    """

    year: int | None = None
    departments: tuple[str, ...] = ()

    def for_cube(self, cube: Cube) -> Self:
        """Return this scope with its year capped at the cube's latest vintage."""
        return (
            self if self.year is None else replace(self, year=cube.vintage(self.year))
        )

    def covers_year(self, column: str) -> Column:
        return (
            lit(True)
            if self.year is None
            else col(column).isNull() | (col(column) == self.year)
        )

    def covers_department(self, column: str) -> Column:
        return (
            col(column).isNull() | col(column).isin(*self.departments)
            if self.departments
            else lit(True)
        )

    def covers_commune(self, column: str) -> Column:
        """Return a predicate that matches commune codes on their two- or three-character department prefix."""
        if not self.departments:
            return lit(True)
        return substring(column, 1, 2).isin(*self.departments) | substring(
            column, 1, 3
        ).isin(*self.departments)

    @property
    def label(self) -> str:
        """The directory name for this scope. Departments are hashed to stay within file name length limits."""
        digest = hashlib.sha256(
            " ".join(sorted(self.departments)).encode()
        ).hexdigest()[:16]
        return f"{self.year or 'all'}-{digest if self.departments else 'all'}"


FULL_SCOPE = Scope()
