"""SQL statements that state what some jobs return, for checking the jobs against another engine.

Each file is named for the result it computes and reads the tables under
their stored names (``txn_history``, ``product_dim``, the feeds). ``{name}``
in a statement stands for the statement of that name, in brackets.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_][a-z_0-9]+)\}", lambda m: f"(\n{statement(m[1])}\n)", text)


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
