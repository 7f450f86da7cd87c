"""Reference SQL definitions of the plans' results, in the DuckDB dialect.

The queries specify each plan's expected output as directly as possible and are not designed to
scale. The tests compare each plan against its definition.
"""

from importlib import resources
from textwrap import indent


def load_shared_views() -> str:
    """Return the ``WITH`` clause containing the CTEs shared by the definitions."""
    return (resources.files(__package__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )


def load_sql_definitions() -> dict[str, str]:
    """Return the full SQL statement for each plan that has a definition, keyed by plan name.

    The statements expect views named after the shop's tables.
    """
    domain_dirs = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for domain_dir in domain_dirs
        for file in domain_dir.iterdir()
        if file.name.endswith(".sql")
    }
    views = load_shared_views()
    return {
        name: f"{views}FROM (\n{indent(queries[name], '    ')})"
        for name in sorted(queries)
    }
