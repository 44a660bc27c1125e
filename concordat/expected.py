"""Load the DuckDB reference SQL used to independently verify each exact query.

The statements are stored in the `sql` folder of the query's package, one file per result. A
statement reads input tables by name and lists the statements it depends on in a `-- uses:` comment.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_expected_sql(
    root: Path = Path(__file__).parent, **overrides: str
) -> dict[str, str]:
    """Return every statement under `root` by name, with its dependencies included as CTEs.

    Statements passed as keyword arguments override the files of the same name.
    """
    statements = {
        path.stem: path.read_text("utf-8") for path in sorted(root.rglob("*.sql"))
    }
    statements |= overrides

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(statements[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [*(n for dep in direct_deps for n in resolve_dependencies(dep)), name]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{statements[cte]})"
            for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in statements}
