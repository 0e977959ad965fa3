"""Reference SQL of the jobs, for checking them with an independent engine.

``sql/`` holds one file per job, named after it, plus shared fragments: the
five staging models (``stg_*``), the dimension (``dim_user``) and the
first-build facts (``fact_*``).  Each fragment also exists in variants named
with a suffix: ``_unique`` reads the raw tables with exact repeated rows
removed, ``_current`` also keeps only the last landed rows of each id, and
``_landed_before_cut`` reads only rows landed before
2024-07-01 00:00:00 (the state a first build saw before an incremental run).  :func:`load_sql`
returns a job's SQL with every fragment it mentions defined in front of it as
a common table expression, ready for DuckDB with the raw tables registered
under their own names.
"""

from __future__ import annotations

import re
from importlib import resources

from cowrie.sources.schemas import ROW_KEY

_FRAGMENT_SOURCES = {
    "stg_user": "raw_users",
    "stg_lightning_txn": "raw_lightning_txn",
    "stg_onchain_txn": "raw_onchain_txn",
    "stg_p2p_transactions": "raw_p2p_transactions",
    "stg_vas_transaction": "raw_vas_transactions",
}
_FRAGMENTS = tuple(_FRAGMENT_SOURCES) + (
    "dim_user", "fact_lightning_txn", "fact_onchain_txn", "fact_p2p_txn", "fact_vas_txn",
)


def _read(name: str) -> str:
    return resources.files("cowrie.jobs").joinpath("sql", f"{name}.sql").read_text()


_VARIANTS = {
    "_unique": "(SELECT DISTINCT * FROM {raw})",
    "_current": """(SELECT * FROM (SELECT DISTINCT * FROM {raw}) QUALIFY trim({key}, ' ') IS NULL
        OR ingested_at = max(ingested_at) OVER (PARTITION BY trim({key}, ' ')))""",
    "_landed_before_cut": "(SELECT * FROM {raw} WHERE ingested_at < TIMESTAMP '2024-07-01 00:00:00')",
}


def _fragment(name: str) -> str:
    for suffix, source in _VARIANTS.items():
        if name.endswith(suffix):
            base = name[: -len(suffix)]
            text = _read(base)
            if base in _FRAGMENT_SOURCES:
                raw = _FRAGMENT_SOURCES[base]
                return re.sub(rf"\bFROM {raw}\b", f"FROM {source.format(raw=raw, key=ROW_KEY[raw])} AS {raw}", text)
            for other in _FRAGMENTS:
                text = re.sub(rf"\b{other}\b", f"{other}{suffix}", text)
            return text
    return _read(name)


def _mentions(sql: str) -> list[str]:
    names = []
    for base in _FRAGMENTS:
        if re.search(rf"\b{base}\b", sql):
            names.append(base)
        for suffix in _VARIANTS:
            if re.search(rf"\b{base}{suffix}\b", sql):
                names.append(f"{base}{suffix}")
    return names


def load_sql(name: str) -> str:
    """The complete SQL of job ``name``."""
    body = _read(name)
    ordered: list[str] = []

    def visit(fragment: str) -> None:
        if fragment in ordered:
            return
        for dep in _mentions(_fragment(fragment)):
            if dep != fragment:
                visit(dep)
        ordered.append(fragment)

    for fragment in _mentions(body):
        if fragment != name:
            visit(fragment)
    if not ordered:
        return body
    ctes = ",\n".join(f"{f} AS (\n{_strip_comments(_fragment(f))}\n)" for f in ordered)
    stripped = _strip_comments(body).lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{stripped}"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = resources.files("cowrie.jobs").joinpath("sql").iterdir()
    names = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return [n for n in names if n not in _FRAGMENTS]
