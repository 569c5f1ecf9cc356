"""Rule packs: config files that define the quality rules for a table. Built-in packs ship in this package.

A pack has a `dataset`, under which its reports are stored, and `rules`. The dataset is also the table
to validate, unless a `source` section overrides it with any of:

- `table` or `dataset`: the table name
- `type`: 'jdbc' for a table in the serving database, otherwise a lake table
- `location`: an alternative folder or JDBC URL to read from
"""

import json
import tomllib
from dataclasses import dataclass
from importlib import import_module, resources
from pathlib import Path

from marketlens.quality.rules import Rule

# Import PyYAML lazily, since only YAML packs need it.
PARSERS = {".toml": tomllib.loads, ".json": json.loads} | dict.fromkeys(
    (".yaml", ".yml"), lambda text: import_module("yaml").safe_load(text)
)


@dataclass(frozen=True)
class RulePack:
    """A set of rules, the dataset name used for their reports, and the location of the table to validate."""

    dataset: str
    rules: tuple[Rule, ...]
    table: str
    in_database: bool = False
    location: str | None = None


def load_pack(name_or_path: str) -> RulePack:
    """Load a built-in pack by name, or a TOML, JSON or YAML pack by path."""
    path = Path(name_or_path)
    if path.suffix in PARSERS:
        config = PARSERS[path.suffix](path.read_text(encoding="utf-8"))
    else:
        config = tomllib.loads(
            (resources.files(__name__) / f"{name_or_path}.toml").read_text(
                encoding="utf-8"
            )
        )
    source = config.get("source", {})
    return RulePack(
        dataset=config["dataset"],
        rules=tuple(map(Rule.declared, config["rules"])),
        table=source.get("table") or source.get("dataset") or config["dataset"],
        in_database=source.get("type") == "jdbc",
        location=source.get("location"),
    )
