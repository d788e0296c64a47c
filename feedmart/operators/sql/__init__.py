"""DuckDB SQL stating what several queries return, used by the tests as an independent check.

Each `<name>.sql` file is a query over the tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


ALL = {n: load(n) for n in names()}
