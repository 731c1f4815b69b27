"""Plain-Python readings of uploaded lines, written independently of Spark, for comparison."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

import duckdb

COLUMNS = ("id", "turns", "winner", "white_rank", "black_rank", "white_player", "opening")
INTS = ("id", "turns", "white_rank", "black_rank")


def load_files(data_dir: str) -> dict[str, list[tuple[int, str]]]:
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{data_dir}/upload_lines.parquet'").fetchall()
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    for lines in files.values():
        lines.sort()
    return files


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def quoted_cells(text: str) -> dict:
    cells = next(csv.reader([text]))
    cells = (cells + [None] * len(COLUMNS))[: len(COLUMNS)]
    return {c: (v if v not in ("", None) else None) for c, v in zip(COLUMNS, cells)}


def valid_int(v) -> bool:
    return v is not None and re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2**63) <= int(v) < 2**63


def classified(data_dir: str):
    """Yield (file_name, line_no, raw line, kind, cells) for every line."""
    for f, lines in load_files(data_dir).items():
        for i, (n, line) in enumerate(lines):
            text = strip_cr(line)
            if i == 0:
                yield f, n, line, "first", None
            elif text == "":
                yield f, n, line, "blank", None
            else:
                cells = quoted_cells(text)
                if cells["id"] == "id":
                    kind = "header"
                elif all(valid_int(cells[c]) for c in INTS):
                    kind = "accepted"
                else:
                    kind = "rejected"
                yield f, n, line, kind, cells
