"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``<name>.sql`` beside the job modules states one job's result over the
raw tables, registered as views under their table names. A file may embed
another job's SQL as ``{other}``, or with its own window as
``{other@YYYY-MM-DD@YYYY-MM-DD}``; ``{start}`` and ``{end}`` are the window
dates. The SQL is written in the plain join-then-group form, so it checks the
rewrites the Spark jobs make (aggregating before joining, semi joins) against
an independent statement of the same result.
"""

from __future__ import annotations

import re
from pathlib import Path

from shopsight.config import DEFAULT_WINDOW, AnalysisWindow

_HERE = Path(__file__).parent
_REF = re.compile(r"\{(\w+)(?:@(\d{4}-\d\d-\d\d)@(\d{4}-\d\d-\d\d))?\}")
_FRAGMENT = re.compile(r"\{(fold|clean|clean32):([\w.]+)\}")

# Accent folding in DuckDB: Latin letters U+00C0..U+017F lose their accents
# (strip_accents) except the letters folding to other letters, listed here;
# the no-break space becomes a space; everything else is kept.
FOLD_SQL = (
    "array_to_string(list_transform(string_split($x, ''), lambda c: CASE"
    " WHEN unicode(c) = 160 THEN ' '"
    " WHEN c = 'ª' THEN 'a' WHEN c = 'º' THEN 'o'"
    " WHEN c = 'ß' THEN 'ss' WHEN c = 'æ' THEN 'ae' WHEN c = 'Æ' THEN 'AE'"
    " WHEN c = 'œ' THEN 'oe' WHEN c = 'Œ' THEN 'OE' WHEN c = 'ø' THEN 'o' WHEN c = 'Ø' THEN 'O'"
    " WHEN c = 'ð' THEN 'd' WHEN c = 'đ' THEN 'd' WHEN c = 'Ð' THEN 'D' WHEN c = 'Đ' THEN 'D'"
    " WHEN c = 'ł' THEN 'l' WHEN c = 'Ł' THEN 'L' WHEN c = 'þ' THEN 'th' WHEN c = 'Þ' THEN 'Th'"
    " WHEN c = 'ı' THEN 'i' WHEN c = 'µ' THEN 'u' WHEN c = 'ĸ' THEN 'k' WHEN c = 'ŋ' THEN 'ng' WHEN c = 'Ŋ' THEN 'NG'"
    " WHEN unicode(c) BETWEEN 192 AND 383 AND unicode(c) NOT IN (215, 247) THEN strip_accents(c)"
    " ELSE c END), '')"
)
_WS = "[ \\t\\n\\r\\x0B\\f]"


def _first_n(expr: str, pattern: str, repl: str, cap: int | None) -> str:
    if cap is None:
        return f"regexp_replace({expr}, '{pattern}', '{repl}', 'g')"
    for _ in range(cap):
        expr = f"regexp_replace({expr}, '{pattern}', '{repl}')"
    return expr


def clean_sql(x: str, cap: int | None = None) -> str:
    """The seven cleaning steps as one DuckDB expression over column ``x``."""
    e = _first_n(f"coalesce({x}, '')", "\\n", " ", cap)
    e = FOLD_SQL.replace("$x", e)
    e = _first_n(e, "[^A-Za-z0-9_ \\t\\n\\r\\x0B\\f]", "", cap)
    e = _first_n(e, "\\b([0-9]+|[a-z])\\b *", "", cap)
    e = f"regexp_replace({e}, '[0-9]+', '', 'g')"
    return f"regexp_replace(lower({e}), '^{_WS}+|{_WS}+$', '', 'g')"


def _fragment(m: re.Match) -> str:
    kind, x = m.group(1), m.group(2)
    if kind == "fold":
        return FOLD_SQL.replace("$x", x)
    return clean_sql(x, 32 if kind == "clean32" else None)


def available() -> list[str]:
    """Jobs with reference SQL; files starting with '_' are shared building blocks."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def sql_for(name: str, window: AnalysisWindow = DEFAULT_WINDOW) -> str:
    """The composed SQL of one job, with embedded jobs expanded."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")

    def expand(m: re.Match) -> str:
        ref, start, end = m.group(1), m.group(2), m.group(3)
        if ref == "start":
            return f"DATE '{window.start.isoformat()}'"
        if ref == "end":
            return f"DATE '{window.end.isoformat()}'"
        inner = AnalysisWindow.of(start, end) if start else window
        return "(" + sql_for(ref, inner) + ")"

    return _REF.sub(expand, _FRAGMENT.sub(_fragment, text)).strip().rstrip(";")


def all_sql(window: AnalysisWindow = DEFAULT_WINDOW) -> dict[str, str]:
    return {name: sql_for(name, window) for name in available()}
