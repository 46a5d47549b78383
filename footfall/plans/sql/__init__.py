"""Reference SQL (DuckDB dialect) defining each plan's expected output over the dataset's tables.

The statements are not optimised. They document the plans, and the tests compare plan output against
them. They assume the UTC time zone. `{{name}}` expands to `name.sql` as a subquery.
"""

import re
from importlib.resources import files


def is_defined(name: str) -> bool:
    """Return whether `name.sql` exists. Approximate plans and models have no reference SQL."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load `name.sql` and recursively expand its subquery placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
