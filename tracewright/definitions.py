"""The exact queries restated in DuckDB SQL, as plainly as possible and with no regard for speed.

Each lies in the `sql` folder beside its code and reads the tables under their own names. `${name}`
stands for the text of another file; those whose names begin with an underscore are only such parts.
"""

from importlib import resources
from string import Template

_PACKAGES = ("plans", "jobs", "streaming")


def load_sql_definitions() -> dict[str, str]:
    """The complete SQL text of each query that has one, by query name."""
    sources = {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for package in _PACKAGES
        for file in resources.files(f"tracewright.{package}").joinpath("sql").iterdir()
    }

    def expand(name: str) -> str:
        return sources[name].substitute(
            {part: expand(part) for part in sources[name].get_identifiers()}
        )

    return {name: expand(name) for name in sorted(sources) if not name.startswith("_")}
