"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<name>.sql`` file reads the relay's tables registered as views under
their table names. The files in ``sql/with_decoder`` also call
``repair_utf8(blob)``, ``is_well_formed_utf8(blob)`` and
``well_formed_prefix(blob)``, which a caller registers from a model of the
JVM's lenient UTF-8 decoder, since SQL engines do not decode that way.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def decoder_reference_sql(name: str) -> str:
    return (SQL_DIR / "with_decoder" / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
