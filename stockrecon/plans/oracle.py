"""Reference SQL of the named queries, for checking them against an independent engine.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect, the tables registered as
views under their names) what one named query returns with its default parameters
(``queries.DEFAULTS``). ``${name}`` placeholders take those parameters, and the shared
common table expressions of the ``sql/_<fragment>.sql`` files (``${items}``,
``${slaughter}``, ``${queue}``, ``${checks}``), adapted to the query's scope.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from stockrecon.config import BRANCH_PAIRS, resolve_branch
from stockrecon.plans.queries import DEFAULTS

SQL_DIR = Path(__file__).with_name("sql")

ALL_SOURCE_CODES = ", ".join(f"'{pair[0]}'" for pair in BRANCH_PAIRS)

SINGLE_BRANCH = {
    "header_scope": "rtrim(h.branch) = '${source_branch}'"
    " AND h.stock_date BETWEEN DATE '${start}' AND DATE '${end}'",
    "slaughter_scope": "rtrim(h.branch) = '${source_branch}'"
    " AND h.move_date BETWEEN DATE '${start}' AND DATE '${end}'",
    "qty_test": "i.qty <> 0",
    "item_filter": "",
    "outbound_side": "TRUE",
    "inbound_side": "TRUE",
}
ALL_BRANCHES = {
    "header_scope": f"rtrim(h.branch) IN ({ALL_SOURCE_CODES}) AND h.stock_date IS NOT NULL",
    "slaughter_scope": f"rtrim(h.branch) IN ({ALL_SOURCE_CODES}) AND h.move_date IS NOT NULL",
}

# How each query's scope differs from one branch over the default period.
VARIANTS = {
    "reconcile_items_strict_direction": {"inbound_side": "FALSE"},
    "reconcile_items_include_aux_only": {"qty_test": "(i.qty <> 0 OR i.aux_qty <> 0)"},
    "reconcile_items_filtered": {"item_filter": "AND i.product = '${filter_product}'"},
    "reconcile_items_all_branches": ALL_BRANCHES,
    "reconcile_slaughter_all_branches": ALL_BRANCHES,
    "item_status_summary": ALL_BRANCHES,
    "slaughter_verdict_summary": ALL_BRANCHES,
    "unmapped_products": ALL_BRANCHES,
    "product_mapping_proposals": ALL_BRANCHES,
    "repair_impact_preview": ALL_BRANCHES,
    "ledger_posting_delay": ALL_BRANCHES,
    "integration_health_daily": ALL_BRANCHES,
    "done_without_posting": ALL_BRANCHES,
    "integration_replay_job": ALL_BRANCHES,
    "maintenance_followup": ALL_BRANCHES,
    "monthly_volume_balance": ALL_BRANCHES,
}


def _literal(value: object) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def parameters(name: str) -> dict[str, str]:
    params = {k: _literal(v) for k, v in DEFAULTS.items()}
    source, target, _ = resolve_branch(DEFAULTS["branch"])
    params.update(source_branch=source, target_branch=target)
    params["check_branch_target"] = resolve_branch(DEFAULTS["check_branch"])[1]
    scope = {**SINGLE_BRANCH, **VARIANTS.get(name, {})}
    params.update({k: Template(v).safe_substitute(params) for k, v in scope.items()})
    fragments = {
        p.stem[1:]: Template(p.read_text()).safe_substitute(params)
        for p in SQL_DIR.glob("_*.sql")
    }
    xref = fragments.pop("xref")
    params["items"] = f"{xref},\n{fragments['items']}"
    params["slaughter"] = f"{xref},\n{fragments['slaughter']}"
    params["items_and_slaughter"] = f"{xref},\n{fragments['items']},\n{fragments['slaughter']}"
    params["queue"] = fragments["queue"]
    params["checks"] = fragments["checks"]
    params["worklist"] = fragments["worklist"]
    return params


def sql_for(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return Template(text).safe_substitute(parameters(name))


def all_sql() -> dict[str, str]:
    return {p.stem: sql_for(p.stem) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
