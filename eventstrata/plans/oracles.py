"""DuckDB SQL stating what some queries return, kept as ``.sql`` files beside the operators.

Each file is named after the query it states and reads the lake's tables as views under their
table names. The tests run both sides and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators"
ORACLE_SQL = {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
