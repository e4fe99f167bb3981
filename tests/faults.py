"""Fault injection: crash a job when a table's files are written but not yet published."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tillbook.sources.folders import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(table: str, write: int = 1, published: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` on the given write to a table, before or after it is published."""
    original_create_text = Folder.create_text
    write_counter = count(1)

    def create_text_with_crash(folder: Folder, child: str, text: str) -> None:
        should_crash = (
            folder.path.endswith(f"/{table}/_versions") and next(write_counter) == write
        )
        if published or not should_crash:
            original_create_text(folder, child, text)
        if should_crash:
            raise SimulatedCrash(table)

    with patch.object(Folder, "create_text", create_text_with_crash):
        yield
