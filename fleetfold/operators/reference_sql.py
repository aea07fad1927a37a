"""Reference SQL kept beside the operators, as plain statements over the tables.

Each ``<name>.sql`` file in this package states in SQL what one job returns,
over views named like the fleet tables. Tests run them on an embedded SQL
engine and compare. A line ``{{other}}`` is replaced by the text of
``other.sql``, so shared steps such as default filling are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("part_"))


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)
