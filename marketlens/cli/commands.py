"""Helpers for registering CLI commands and parsing their arguments."""

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, NamedTuple

from marketlens.operators.paging import Page
from marketlens.sources.raw import RawSource
from marketlens.storage.lake import Lake

type Argument = tuple[tuple[str, ...], dict[str, Any]]
type Handler = Callable[[Namespace, RawSource, Lake], int | None]


class Command(NamedTuple):
    name: str
    arguments: tuple[Argument, ...]
    run: Handler


class CommandRegistry(list[Command]):
    def add(self, name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
        """Register a function as a command. Its docstring is the help text and its return value the exit status."""

        def register(handler: Handler) -> Handler:
            self.append(Command(name, arguments, handler))
            return handler

        return register


def argument(*flags: str, **options: Any) -> Argument:
    return flags, options


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def page_number(text: str) -> int:
    return Page(number=int(text)).number


def page_size(text: str) -> int:
    return Page(size=int(text)).size


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
