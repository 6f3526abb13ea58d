"""SQL statements of what each analysis returns, written independently of the
DataFrame code, for checking results in a second engine (views named after the
five raw tables)."""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
# Each statement sits in a ``sql`` folder beside the code of the job it describes.
_SQL_DIRS = [_PACKAGE / "operators" / "sql", _PACKAGE / "plans" / "sql", _PACKAGE / "streaming" / "sql"]


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _SQL_DIRS for p in folder.glob("*.sql")}


def available() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    return _files()[name].read_text()
