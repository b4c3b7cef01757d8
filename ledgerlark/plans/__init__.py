"""End-to-end jobs and reports built from the operators.

Some reports come with a reference SQL text (a `.sql` file beside the module that builds the
report) stating the same result over the input tables; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating a report's result, by name."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
