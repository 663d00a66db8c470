"""Reference SQL for the queries whose result SQL can state exactly.

Each ``<query>.sql`` file computes the same result as the query of that name
over the input tables registered as views under their table names.  The
tests run these statements on an independent engine and compare.  Shared
prefixes (``{valid}``, ``{dictionaries}``, ...) are expanded by ``load``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_PREFIXES = {"{valid}": "valid_reviews", "{dictionaries}": "dictionaries", "{latest}": "latest_metrics",
             "{store}": "store_lists"}


@cache
def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    for _ in range(4):
        for marker, prefix in _PREFIXES.items():
            if marker in text:
                text = text.replace(marker, (_HERE / f"{prefix}.sql").read_text().strip())
    return text


def available() -> list[str]:
    shared = set(_PREFIXES.values())
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)
