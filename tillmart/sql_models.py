"""DuckDB SQL reference implementations that the tests compare job outputs against.

Each package stores its models in its ``sql`` directory, one per file. A model references feeds by name
and can reference any other model by its file stem. Jobs never run these models.
"""

import re
from pathlib import Path

from tillmart.functions.fiscal import MONTH_NAMES

# SQL templates for placeholders such as ``{amount:unit_price_incl}`` or ``{percent:part; whole}``.
# ``exact`` removes VAT and returns a double; ``cents`` removes VAT and rounds using integer arithmetic.
SNIPPETS = {
    "text": "nullif(trim({0}, ' '), '')",
    "code": "upper(nullif(trim({0}, ' '), ''))",
    "branch": "if(trim(replace({0}, '-', ''), ' ') = '', null, upper(replace(trim({0}, ' '), '-', '')))",
    "integer": "try_cast(regexp_extract({0}, '^ *(-?[0-9]{{1,4}}) *$', 1) as integer)",
    "amount": "try_cast(regexp_extract({0}, '^ *(-?[0-9]{{1,12}}([.][0-9]{{1,2}})?) *$', 1) as decimal(18, 2))",
    "date": "try_cast(regexp_extract({0}, '^ *([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) *$', 1) as date)",
    "period": "try_strptime(regexp_extract({0}, '^ *([0-9]{{4}}/[0-9]{{2}}) *$', 1), '%Y/%m')::date",
    "fiscal_year": "('FY' || strftime({0} + interval 10 month, '%y'))",
    "in_calendar": "({0} between date '2024-03-01' and date '2027-02-28')",
    "exact": "(({0})::double / 1.15)",
    "cents": "(0.01 * (((20000 * ({0}))::hugeint + 115 * sign({0})::integer) // 230)::bigint)::decimal(18, 2)",
    "percent": "(100 * ({0})::double / nullif({1}, 0))",
    "change": "(100 * (({0}) - ({1}))::double / nullif({1}, 0))",
    "month_columns": ", ".join(
        f'(sum({{0}}) filter (month(month_start) = {month}))::decimal(18, 2) as "{MONTH_NAMES[month - 1]}"'
        for month in (*range(3, 13), 1, 2)
    ),
}


class SqlModels:
    """Registry of the SQL models in this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        roots = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file for root in roots for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Compile the named model and its dependencies into a single query over the feeds."""
        return self.expand(f"select * from {name}")

    def expand(self, query: str) -> str:
        """Prepend the models that a query depends on as CTEs, in dependency order."""
        ctes: dict[str, str] = {}
        self._gather(query, ctes)
        return (
            "with\n"
            + ",\n".join(f"{name} as (\n{sql})" for name, sql in ctes.items())
            + f"\n{query}"
        )

    def _gather(self, sql: str, ctes: dict[str, str]) -> None:
        for name in re.findall(r"\b(?:from|join)\s+(\w+)", re.sub("--.*", "", sql)):
            if name in self and name not in ctes:
                model_sql = self._files[name].read_text()
                self._gather(model_sql, ctes)
                ctes[name] = _expand_snippets(model_sql)


def _expand_snippets(sql: str) -> str:
    return re.sub(
        r"\{(\w+):([^{}]+)\}",
        lambda match: SNIPPETS[match[1]].format(*match[2].split(";")),
        sql,
    )
