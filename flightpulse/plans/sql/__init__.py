"""Reference implementations of the plans in plain DuckDB SQL, used by the tests to verify results.

Statements query the exported tables by name. ``{{name}}`` includes ``parts/name.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(text: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: statement(f"parts/{match[1]}").strip(), text
    )
