"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``.sql`` file beside this module is one self-contained query over the
feed tables registered as views under their own names; timestamps are
returned as UTC wall-clock values.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Text of the reference query ``name`` (file ``name.sql`` in this package).

    A line ``{{fragment}}`` is replaced by the file ``fragment.sql``, so shared
    CTEs (the MD4 key, the transaction mapping) are written once.
    """
    text = _read(name)
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + _read(text[start + 2:end]).strip() + text[end + 2:]
    return text
